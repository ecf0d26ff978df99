"""Column expressions for event types, prices, categories and the metrics derived from them."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The event types of the conversion funnel, in order.
VIEW, CART, PURCHASE = FUNNEL_STEPS = ("view", "cart", "purchase")

# The placeholder for a missing brand or category code.
UNKNOWN = "unknown"


def is_event_type(event_type: str) -> Column:
    """Check whether the event type matches exactly, including case and whitespace."""
    return F.col("event_type") == event_type


def is_finite(value: Column | str) -> Column:
    """Check whether a double is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_price() -> Column:
    """Return the event's price, or null if it is NaN or infinite."""
    return F.when(is_finite("price"), F.col("price"))


def has_positive_price() -> Column:
    """Check whether the event's price is finite and greater than zero."""
    return is_finite("price") & (F.col("price") > 0)


def is_sale() -> Column:
    """Check whether the event is a purchase with a finite, positive price."""
    return is_event_type(PURCHASE) & has_positive_price()


def id_to_string(identifier: Column) -> Column:
    """Cast an id to a string without losing precision, preserving nulls."""
    return identifier.cast("string")


def main_category(code: Column | str = "category_code") -> Column:
    """Return the top level of a dot-separated category code, or ``unknown`` if the code is null."""
    return F.coalesce(F.substring_index(code, ".", 1), F.lit(UNKNOWN))


def round_to_cents(amount: Column | str) -> Column:
    """Round a monetary amount to two decimal places."""
    return F.round(amount, 2)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, or null if the denominator is zero."""
    return F.try_divide(numerator * 100.0, denominator)


def funnel_step_counts(prefix: str = "") -> list[Column]:
    """Return the count aggregates ``views``, ``carts`` and ``purchases``, with an optional name prefix."""
    return [
        F.count_if(is_event_type(step)).alias(f"{prefix}{step}s")
        for step in FUNNEL_STEPS
    ]


def finite_revenue() -> Column:
    """Return an aggregate that sums finite purchase prices, defaulting to 0 if there are none."""
    return F.coalesce(
        F.sum(F.when(is_event_type(PURCHASE), finite_price())), F.lit(0.0)
    )


def conversion_rates() -> list[Column]:
    """Compute the three funnel conversion percentages from the columns of :func:`funnel_step_counts`."""
    return [
        percent(F.col(f"{to_step}s"), F.col(f"{from_step}s")).alias(
            f"{from_step}_to_{to_step}_pct"
        )
        for from_step, to_step in ((VIEW, CART), (CART, PURCHASE), (VIEW, PURCHASE))
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return aggregates that sum partial results, keeping the original column names."""
    return [F.sum(column).alias(column) for column in columns]
