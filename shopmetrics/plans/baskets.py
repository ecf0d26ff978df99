"""Market basket analysis and product similarity queries."""

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.operators import baskets
from shopmetrics.plans import inputs
from shopmetrics.plans.inputs import SILVER_SQL


def _memberships_sql(group_key: str, condition: str = "event_type = 'purchase'") -> str:
    """Build SQL for distinct products per group (``holder``), with each product's group count as ``size``."""
    return f"""(
        SELECT *, count(*) OVER (PARTITION BY product_id) AS size
        FROM (
            SELECT DISTINCT {group_key} AS holder, product_id FROM {SILVER_SQL}
            WHERE {condition} AND {group_key} IS NOT NULL AND product_id IS NOT NULL))"""


_PAIRS_SQL = """(
    SELECT one.product_id, other.product_id AS other_product_id, one.size, other.size AS other_size, count(*) AS shared
    FROM members AS one JOIN members AS other ON one.holder = other.holder AND one.product_id <> other.product_id
    GROUP BY ALL)"""
_BASKET_COUNT_SQL = "(SELECT count(DISTINCT holder) FROM members)"


def basket_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute association rules (support, confidence and lift) for product pairs bought in the same session."""
    return baskets.basket_pair_rules(inputs.read_silver(spark, data_dir))


BASKET_PAIR_RULES_SQL = f"""
WITH members AS {_memberships_sql("user_session")}
SELECT product_id, other_product_id, shared AS baskets, shared / {_BASKET_COUNT_SQL} AS support,
    shared / size AS confidence, shared / size / (other_size / {_BASKET_COUNT_SQL}) AS lift
FROM {_PAIRS_SQL} WHERE shared >= 2"""


def also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top ten related products by cosine similarity of their buyer sets."""
    return baskets.also_bought(inputs.read_silver(spark, data_dir))


ALSO_BOUGHT_SQL = f"""
WITH members AS {_memberships_sql("user_id")}
SELECT product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY round(similarity, 9) DESC, other_product_id)::INTEGER AS rank,
    other_product_id, shared AS shared_buyers, similarity
FROM (SELECT *, shared / sqrt(size * other_size) AS similarity FROM {_PAIRS_SQL}) QUALIFY rank <= 10"""


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of two or more products bought in the same session."""
    return baskets.frequent_baskets(inputs.read_silver(spark, data_dir))


FREQUENT_BASKETS_SQL = f"""
WITH RECURSIVE members AS {_memberships_sql("user_session")},
occurrences (ids, holder) AS (
    SELECT [product_id], holder FROM members
    UNION ALL
    SELECT list_append(ids, product_id), holder FROM occurrences JOIN members USING (holder)
    WHERE product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= greatest(3, {_BASKET_COUNT_SQL} / 10000))
SELECT array_to_string(ids, ',') AS products, CAST(len(ids) AS INTEGER) AS n_products, count(*) AS baskets,
    count(*) / {_BASKET_COUNT_SQL} AS support
FROM occurrences WHERE len(ids) > 1 GROUP BY ids"""


def co_purchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph of products repeatedly bought together."""
    return baskets.co_purchase_groups(inputs.read_silver(spark, data_dir))


CO_PURCHASE_GROUPS_SQL = f"""
WITH RECURSIVE members AS {_memberships_sql("user_session")},
links AS (SELECT * FROM {_PAIRS_SQL} WHERE shared >= 2),
reached (product_id, origin) AS (
    SELECT product_id, product_id FROM members
    UNION
    SELECT other_product_id, origin FROM reached JOIN links USING (product_id) WHERE origin < other_product_id)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT product_id, min(origin) AS group_id FROM reached GROUP BY ALL)"""


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with at least ten users each whose user sets have a Jaccard similarity of 0.5 or more."""
    return baskets.similar_products(inputs.read_silver(spark, data_dir))


SIMILAR_PRODUCTS_SQL = f"""
WITH members AS (SELECT * FROM {_memberships_sql("user_id", "true")} WHERE size >= 10)
SELECT product_id, other_product_id, shared / (size + other_size - shared) AS similarity
FROM {_PAIRS_SQL} WHERE product_id < other_product_id AND similarity >= 0.5"""
