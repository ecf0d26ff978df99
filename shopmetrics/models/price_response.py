"""Per-category model of how discounts affect the purchase probability of a viewed product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.events import (
    PURCHASE,
    VIEW,
    has_positive_price,
    is_event_type,
    sum_columns,
)
from shopmetrics.operators.cleaning import drop_missing_keys
from shopmetrics.operators.joins import null_safe_join
from shopmetrics.workspace import checkpoint

_GROUP_KEYS = ["main_category"]
_MAX_STEPS = 200
# A fit has converged when the expected log-likelihood gain of the next Newton step is below this value.
_GAIN_TOLERANCE = 1e-10


def price_response_model(cleaned: DataFrame) -> DataFrame:
    """Fit a logistic regression of purchase on log(price / product's maximum price) per top-level category.

    Each observation is a product viewed in a session, at its lowest price in that session. ``intercept`` and
    ``slope`` are null where price separates the outcomes, as no maximum likelihood estimate exists.
    Duplicate events do not affect the result, so the input need not be deduplicated.
    """
    price_counts = checkpoint(_aggregate_by_price(cleaned))
    x_purchased = F.when(F.col("bought") > 0, F.col("x"))
    x_not_purchased = F.when(F.col("bought") < F.col("cases"), F.col("x"))
    has_overlap = (F.min(x_purchased) < F.max(x_not_purchased)) & (
        F.min(x_not_purchased) < F.max(x_purchased)
    )
    groups = checkpoint(
        price_counts.groupBy(*_GROUP_KEYS).agg(
            *sum_columns("cases", "bought"), has_overlap.alias("has_fit")
        )
    )
    return groups.drop("has_fit").join(
        _fit_logistic_by_group(price_counts, groups.filter("has_fit")),
        _GROUP_KEYS,
        "left",
    )


def _aggregate_by_price(cleaned: DataFrame) -> DataFrame:
    """Count observations (``cases``) and purchases (``bought``) per category and relative log price ``x``."""
    product_keys = [*_GROUP_KEYS, "product_id"]
    is_priced_view = is_event_type(VIEW) & has_positive_price()
    prices = checkpoint(
        drop_missing_keys(cleaned, ["product_id"])
        .filter(is_priced_view | is_event_type(PURCHASE))
        .groupBy(*product_keys, "user_session")
        .agg(
            F.min(F.when(is_priced_view, F.col("price"))).alias("price"),
            F.max(is_event_type(PURCHASE)).alias("is_bought"),
        )
        .filter(F.col("price").isNotNull())
        .groupBy(*product_keys, "price")
        .agg(F.count("*").alias("cases"), F.count_if("is_bought").alias("bought"))
    )
    max_prices = prices.groupBy(*product_keys).agg(F.max("price").alias("top_price"))
    x = F.log(F.col("price") / F.col("top_price")).alias("x")
    return (
        null_safe_join(prices, max_prices, product_keys)
        .groupBy(*_GROUP_KEYS, x)
        .agg(*sum_columns("cases", "bought"))
    )


def _fit_logistic_by_group(price_counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Fit all groups at once with Newton's method, using one aggregation over ``price_counts`` per iteration.

    The state holds each group's best coefficients so far and the next step to try. A step that lowers the
    likelihood is rejected and halved.
    """
    state = groups.select(
        *_GROUP_KEYS,
        F.log(F.col("bought") / (F.col("cases") - F.col("bought"))).alias("a"),
        *[F.lit(0.0).alias(name) for name in ("b", "step_a", "step_b")],
        F.lit(float("-inf")).alias("best"),
    )
    intercept = F.col("a") + F.col("step_a")
    slope = F.col("b") + F.col("step_b")
    for _ in range(_MAX_STEPS):
        state = checkpoint(_newton_step(price_counts, state.drop("gain")))
        if state.filter(F.col("gain") > _GAIN_TOLERANCE).isEmpty():
            return state.select(
                *_GROUP_KEYS, intercept.alias("intercept"), slope.alias("slope")
            )
    raise ArithmeticError(f"The price response did not converge in {_MAX_STEPS} steps.")


def _newton_step(price_counts: DataFrame, state: DataFrame) -> DataFrame:
    terms = (
        null_safe_join(price_counts, state, _GROUP_KEYS)
        .selectExpr("*", "a + step_a + (b + step_b) * x AS z", "1 / (1 + exp(-z)) AS p")
        .selectExpr(
            "*", "bought - cases * p AS residual", "cases * p / (1 + exp(z)) AS weight"
        )
    )
    aggregations = {
        "likelihood": "sum(bought * z - cases * (greatest(z, 0) + log1p(exp(-abs(z)))))",
        "g_a": "sum(residual)",
        "g_b": "sum(residual * x)",
        "h_aa": "sum(weight)",
        "h_ab": "sum(weight * x)",
        "h_bb": "sum(weight * x * x)",
    }
    return (
        terms.groupBy(*state.columns)
        .agg(
            *[
                F.expr(expression).alias(name)
                for name, expression in aggregations.items()
            ]
        )
        .selectExpr(
            "*",
            "try_divide(h_bb * g_a - h_ab * g_b, h_aa * h_bb - h_ab * h_ab) AS next_a",
            "try_divide(h_aa * g_b - h_ab * g_a, h_aa * h_bb - h_ab * h_ab) AS next_b",
            "next_a IS NOT NULL AND likelihood >= best - 1e-12 * abs(likelihood) AS is_taken",
        )
        .selectExpr(
            *_GROUP_KEYS,
            "if(is_taken, a + step_a, a) AS a",
            "if(is_taken, b + step_b, b) AS b",
            "if(is_taken, next_a, step_a / 2) AS step_a",
            "if(is_taken, next_b, step_b / 2) AS step_b",
            "if(is_taken, likelihood, best) AS best",
            "if(is_taken, abs(g_a * next_a + g_b * next_b), double('inf')) AS gain",
        )
    )
