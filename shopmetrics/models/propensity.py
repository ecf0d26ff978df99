"""Propensity model for whether a product added to the cart is purchased in the same session."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.events import (
    CART,
    FUNNEL_STEPS,
    PURCHASE,
    VIEW,
    has_positive_price,
    is_event_type,
)
from shopmetrics.functions.times import event_date
from shopmetrics.models.linear import fit_linear_predictor
from shopmetrics.operators.cleaning import drop_missing_keys
from shopmetrics.operators.joins import null_safe_join
from shopmetrics.workspace import checkpoint

_SESSION_KEYS = ["user_id", "user_session"]
_EXAMPLE_KEYS = [*_SESSION_KEYS, "product_id"]

_NUM_FOLDS = 5
# Conversion rates are smoothed with this many pseudo-observations at the global rate.
_PRIOR_CARTS = 5


def cart_purchase_propensity(silver: DataFrame, cutoff: date) -> DataFrame:
    """Return the outcome and purchase probability of each product first carted in a session from ``cutoff`` on.

    The logistic regression uses features available at add-to-cart time: whether the product was viewed first,
    whether the session had an earlier cart event, the price, and the user's and the product's conversion
    rates before the cutoff.
    """
    examples = checkpoint(_build_examples(silver, cutoff))
    is_training = F.col("label").isNotNull()
    num_carts, num_purchases = examples.agg(
        F.count("label"), F.count_if(F.col("label") == 1)
    ).first()
    global_rate = (num_purchases + 1) / (num_carts + 2)
    columns = [*_EXAMPLE_KEYS, "carted_at", "purchased"]
    if num_purchases in (0, num_carts):
        return examples.filter(~is_training).select(
            *columns, F.lit(global_rate).alias("probability")
        )

    encoded = _with_log_odds(
        _with_log_odds(examples, examples, "user_id", global_rate),
        examples,
        "product_id",
        global_rate,
    )
    features = F.array(
        F.col("was_viewed").cast("double"),
        F.col("joins_cart").cast("double"),
        F.col("price").isNull().cast("double"),
        F.log1p(F.zeroifnull("price")),
        "user_id_log_odds",
        "product_id_log_odds",
    )
    model_input = checkpoint(
        encoded.select(*columns, "label", features.alias("features"))
    )
    log_odds = fit_linear_predictor(
        LogisticRegression(regParam=0.001, tol=1e-4), model_input.filter(is_training)
    )
    return model_input.filter(~is_training).select(
        *columns, (1 / (1 + F.exp(-log_odds))).alias("probability")
    )


def _build_examples(silver: DataFrame, cutoff: date) -> DataFrame:
    """Build one example per session and carted product; those carted before the cutoff get a ``label`` as of then."""
    event_time = F.col("event_time")
    carted_at = F.col("carted_at")
    events = drop_missing_keys(silver, _EXAMPLE_KEYS).filter(
        F.col("event_type").isin(*FUNNEL_STEPS)
    )
    by_price = events.groupBy(
        *_EXAMPLE_KEYS,
        F.when(is_event_type(CART) & has_positive_price(), F.col("price")).alias(
            "price"
        ),
    ).agg(
        F.min(F.when(is_event_type(CART), event_time)).alias("carted_at"),
        F.min(F.when(is_event_type(VIEW), event_time)).alias("first_view"),
        F.max(F.when(is_event_type(PURCHASE), event_time)).alias("last_purchase"),
        F.max(
            F.when(is_event_type(PURCHASE) & (F.col("event_date") < cutoff), event_time)
        ).alias("last_known_purchase"),
    )
    first_cart = F.min(F.when(carted_at.isNotNull(), F.struct("carted_at", "price")))
    examples = checkpoint(
        by_price.groupBy(*_EXAMPLE_KEYS)
        .agg(
            first_cart["carted_at"].alias("carted_at"),
            first_cart["price"].alias("price"),
            _is_true(F.min("first_view") < F.min(carted_at)).alias("was_viewed"),
            _is_true(F.max("last_purchase") >= F.min(carted_at)).alias("purchased"),
            _is_true(F.max("last_known_purchase") >= F.min(carted_at))
            .cast("int")
            .alias("label"),
        )
        .filter(carted_at.isNotNull())
    )
    sessions = examples.groupBy(*_SESSION_KEYS).agg(
        F.min(carted_at).alias("cart_opened_at")
    )
    return null_safe_join(examples, sessions, _SESSION_KEYS).withColumns(
        {
            "joins_cart": F.col("cart_opened_at") < carted_at,
            "label": F.when(event_date(carted_at) < cutoff, F.col("label")),
            "fold": F.pmod(F.hash("user_session"), F.lit(_NUM_FOLDS)),
        }
    )


def _with_log_odds(
    df: DataFrame, examples: DataFrame, key: str, global_rate: float
) -> DataFrame:
    """Target-encode ``key`` as the log odds of its smoothed conversion rate in the training examples.

    Training examples get the out-of-fold rate to prevent target leakage.
    """

    def smoothed_log_odds(label: Column) -> Column:
        rate = (F.count_if(label == 1) + _PRIOR_CARTS * global_rate) / (
            F.count(label) + _PRIOR_CARTS
        )
        return F.log(rate / (1 - rate))

    label = F.col("label")
    encodings = examples.groupBy(key).agg(
        smoothed_log_odds(label).alias("all_folds"),
        F.array(
            *[
                smoothed_log_odds(F.when(F.col("fold") != fold, label))
                for fold in range(_NUM_FOLDS)
            ]
        ).alias("other_folds"),
    )
    log_odds = F.when(label.isNull(), F.col("all_folds")).otherwise(
        F.get("other_folds", "fold")
    )
    return null_safe_join(df, encodings, [key]).select(
        *df.columns, log_odds.alias(f"{key}_log_odds")
    )


def _is_true(condition: Column) -> Column:
    return condition.eqNullSafe(True)
