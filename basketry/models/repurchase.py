"""Predict next week's repurchases. Association rules miss these, as they only recommend items a user does not have."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, count_if, lit, log

from basketry.functions.times import truncate_to_day
from basketry.models import logistic
from basketry.plans.lineage import materialize, run_with_metrics
from basketry.plans.sizing import prepare_lookup

_WEEK = timedelta(weeks=1)
# Additive smoothing keeps rates estimated from few visits from being extreme or zero.
_PRIOR_CHANCES, _PRIOR_REPEATS = 20, 0.1


def predict_repurchases(
    purchases: DataFrame, week_start: date, folder: str
) -> DataFrame:
    """Predict repurchases in the week beginning ``week_start`` for each user-item pair with an earlier purchase.

    Returns the ``probability`` and the observed ``bought_again`` label. The model is trained on the preceding week's
    outcomes to avoid leakage from the prediction week. It is saved to ``folder`` and loaded from there for scoring.
    """
    purchase_days = purchases.select(
        "user_key", "item", truncate_to_day(col("event_at")).alias("day")
    ).distinct()
    purchase_days, metrics = run_with_metrics(purchase_days, first=F.min("day"))
    first_day = metrics["first"] or week_start
    logistic.train(
        _build_examples(purchase_days, first_day, week_start - _WEEK),
        _build_features(),
        col("bought_again"),
        folder,
    )
    scored = logistic.predict(
        _build_examples(purchase_days, first_day, week_start), _build_features(), folder
    )
    return scored.select("user_key", "item", "probability", "bought_again")


def _build_examples(
    purchase_days: DataFrame, first_day: date, cutoff: date
) -> DataFrame:
    """Aggregate history before ``cutoff`` per user-item pair, labelled by repurchase in the following week."""
    is_before_cutoff = col("day") < cutoff
    user_items = (
        purchase_days.filter(col("day") < cutoff + _WEEK)
        .groupBy("user_key", "item")
        .agg(
            count_if(is_before_cutoff).alias("times"),
            bool_or(~is_before_cutoff).alias("bought_again"),
        )
        .filter(col("times") > 0)
    )
    user_visits = (
        purchase_days.filter(is_before_cutoff)
        .groupBy("user_key")
        .agg(count_distinct("day").alias("visits"))
    )
    user_items = materialize(user_items.join(prepare_lookup(user_visits), "user_key"))
    item_stats = user_items.groupBy("item").agg(
        F.sum(col("times") - 1).alias("item_repeats"),
        F.sum(col("visits") - 1).alias("item_chances"),
    )
    return user_items.join(prepare_lookup(item_stats), "item").withColumn(
        "weeks", lit(max((cutoff - first_day) / _WEEK, 1.0))
    )


def _build_features() -> dict[str, Column]:
    """Build features from rates rather than counts, since the history is a week longer in scoring than in training."""
    purchase_count = col("times")
    visits = col("visits")
    other_buyers_rate = (col("item_repeats") - (purchase_count - 1) + 1) / (
        col("item_chances") - (visits - 1) + _PRIOR_CHANCES
    )
    return {
        "log_visits_per_week": log(visits / col("weeks")),
        "log_repeats_per_visit": log(
            (purchase_count - 1 + _PRIOR_REPEATS) / (visits + 1)
        ),
        "repeats_per_visit": (purchase_count - 1) / visits,
        "has_repeated": purchase_count > 1,
        "log_repeats_per_visit_of_other_buyers": log(other_buyers_rate),
    }
