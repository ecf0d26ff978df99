"""Schemas of the tables that the jobs read and write.

Schemas are declared explicitly because inference requires an extra pass over the data, and a single
bad value can change the inferred types.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(base: StructType | None = None, **columns: DataType) -> StructType:
    """Build a schema of nullable columns that extends ``base``; overridden columns keep their position."""
    column_types = {field.name: field.dataType for field in base or []} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


RAW_EVENTS = _build_schema(
    event_time=StringType(),
    event_type=StringType(),
    product_id=LongType(),
    category_id=LongType(),
    category_code=StringType(),
    brand=StringType(),
    price=DoubleType(),
    user_id=LongType(),
    user_session=StringType(),
)
EVENT_COLUMNS = tuple(RAW_EVENTS.names)
ID_COLUMNS = ("product_id", "category_id", "user_id")
LABEL_COLUMNS = ("category_code", "brand")

# arrived_at is null for events from the export and set for merged late-arriving events.
SILVER = _build_schema(
    RAW_EVENTS,
    event_time=TimestampType(),
    arrived_at=TimestampType(),
    event_date=DateType(),
)
# Silver loaded from CSV also records each event's source file, which jobs do not need to read.
SILVER_WITH_SOURCE_FILE = _build_schema(SILVER, file_name=StringType())
# Events in the date partitions that a purge rewrites; set_aside flags the rows to quarantine.
STAGED_PURGE = _build_schema(SILVER_WITH_SOURCE_FILE, set_aside=BooleanType())

CLEANED = _build_schema(
    RAW_EVENTS, event_time=TimestampType(), category_id=StringType()
)
SNAPSHOT = _build_schema(
    CLEANED,
    main_category=StringType(),
    day_of_week=StringType(),
    hour_of_day=IntegerType(),
    date=DateType(),
)

SERVING = _build_schema(
    product_id=LongType(),
    category_id=LongType(),
    brand=StringType(),
    total_views=LongType(),
    total_carts=LongType(),
    total_purchases=LongType(),
    total_revenue=DoubleType(),
    unique_users=LongType(),
)
GOLD = _build_schema(SERVING, processing_date=DateType())

USER_SKETCHES = _build_schema(
    brand=StringType(), events=LongType(), users=BinaryType(), event_date=DateType()
)

LATE_EVENTS = _build_schema(
    RAW_EVENTS, delivery_id=LongType(), arrived_at=TimestampType()
)
LANDING_LINES = _build_schema(
    file_name=StringType(),
    line_no=LongType(),
    arrived_at=TimestampType(),
    raw_line=StringType(),
)
RUN_REQUESTS = _build_schema(
    run_id=LongType(), requested_at=TimestampType(), processing_date=StringType()
)
CHAT_STATEMENTS = _build_schema(
    statement_id=LongType(),
    asked_at=TimestampType(),
    question=StringType(),
    sql_text=StringType(),
)

# Tables maintained by the streaming jobs.
GOLD_USERS = _build_schema(
    product_id=LongType(),
    category_id=LongType(),
    brand=StringType(),
    user_id=LongType(),
    batch=LongType(),
    processing_date=DateType(),
)
STREAMING_CLEANED = _build_schema(CLEANED, filed_under=DateType())
HOURLY_FUNNEL = _build_schema(
    hour_start=TimestampType(),
    main_category=StringType(),
    views=LongType(),
    carts=LongType(),
    purchases=LongType(),
    revenue=DoubleType(),
    view_to_purchase_pct=DoubleType(),
    month=DateType(),
)
WINDOW_VIEWS = _build_schema(
    window_start=TimestampType(),
    product_id=LongType(),
    views=LongType(),
    window_date=DateType(),
)
TRENDING_PRODUCTS = _build_schema(
    window_start=TimestampType(),
    rank=IntegerType(),
    product_id=LongType(),
    views=LongType(),
    window_date=DateType(),
)
LATE_DELIVERIES = _build_schema(
    event_date=DateType(),
    delivery_id=LongType(),
    late_rows=LongType(),
    last_arrived_at=TimestampType(),
    max_delay_s=LongType(),
)
LATE_DATES = _build_schema(
    event_date=DateType(),
    late_rows=LongType(),
    deliveries=LongType(),
    last_arrived_at=TimestampType(),
    max_delay_s=LongType(),
)
VISITS = _build_schema(
    user_id=LongType(),
    started_at=TimestampType(),
    ended_at=TimestampType(),
    events=LongType(),
    purchases=LongType(),
    revenue=DoubleType(),
    start_date=DateType(),
    end_date=DateType(),
)
CART_LOG = _build_schema(
    event_type=StringType(),
    user_id=LongType(),
    product_id=LongType(),
    event_time=TimestampType(),
    price=DoubleType(),
    event_date=DateType(),
)
UNPURCHASED_CARTS = _build_schema(
    user_id=LongType(),
    product_id=LongType(),
    carted_at=TimestampType(),
    price=DoubleType(),
    status=StringType(),
    event_date=DateType(),
)
