"""Click probability prediction for offers, and reranking of rule-based recommendations by that probability."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    log,
    log1p,
    size,
    when,
)

from basketry.functions.formats import normalize_label
from basketry.models import logistic
from basketry.operators.recommend import Recommender
from basketry.operators.rules import recommendation_order
from basketry.plans.lineage import materialize, materialize_table
from basketry.plans.ordering import top_k_per_group
from basketry.plans.sizing import prepare_lookup

CHANNELS = ("web", "app", "email", "till")


class ClickModel:
    """Click model, stored in ``folder``, that scores offers on placement, item and user-category affinity features.

    Offers have ``user_key, item_id, channel, slot``. Unknown users and items are scored on the available features.
    """

    def __init__(self, folder: str, users: DataFrame, catalog: DataFrame):
        self._folder = folder
        category = normalize_label("category").alias("category")
        self._catalog = prepare_lookup(
            catalog.select("item_id", category, "price_cents", "in_stock")
        )
        self._tastes = materialize_table(
            users.select(
                "user_key",
                size("items").alias("n_held"),
                explode("items").alias("item_id"),
            )
            .join(self._catalog.dropna(subset="category"), "item_id")
            .groupBy("user_key", "n_held", "category")
            .agg(count("*").alias("n_alike"))
        )

    def train(self, offers: DataFrame) -> None:
        """Train on offers with a non-null ``clicked`` label and save the model."""
        logistic.train(
            self._describe(offers), _build_features(), col("clicked"), self._folder
        )

    def predict(self, offers: DataFrame) -> DataFrame:
        """Score offers with the saved model, adding a click ``probability`` column."""
        scored = logistic.predict(
            self._describe(offers), _build_features(), self._folder
        )
        return scored.select(*offers.columns, "probability")

    def _describe(self, offers: DataFrame) -> DataFrame:
        return offers.join(self._catalog, "item_id", "left").join(
            self._tastes, ["user_key", "category"], "left"
        )


def recommend_by_clicks(
    users: DataFrame, rules: DataFrame, model: ClickModel, channel: str = "web"
) -> DataFrame:
    """Return the offered ``item`` each matched user is most likely to click in the first slot of ``channel``.

    Each row includes the top-ranked rule for that item and ``usual_item``, the baseline chosen by confidence alone.
    """
    offers = Recommender(rules).offers(users).withColumnRenamed("item", "item_id")
    scored = model.predict(
        offers.withColumns({"channel": lit(channel), "slot": lit(1)})
    )
    columns = ["user_key", "item", "rule_id", "confidence", "probability"]
    scored = materialize(scored.withColumnRenamed("item_id", "item").select(columns))

    top_by_probability = top_k_per_group(
        scored, ["user_key"], [desc("probability"), *recommendation_order()], 1
    ).select(columns)
    top_by_confidence = top_k_per_group(
        scored, ["user_key"], recommendation_order(), 1
    ).select("user_key", "item", "probability")
    return top_by_probability.join(
        top_by_confidence.toDF("user_key", "usual_item", "usual_probability"),
        "user_key",
    )


def _build_features() -> dict[str, Column]:
    price = when(col("price_cents") > 0, col("price_cents"))
    n_in_category = coalesce("n_alike", lit(0))
    return {
        **{f"channel_{channel}": col("channel") == channel for channel in CHANNELS},
        "slot": col("slot"),
        "slot_unknown": col("slot").isNull(),
        "log_price": log(price),
        "price_unknown": price.isNull(),
        "in_stock": col("in_stock"),
        "log_held_in_category": log1p(n_in_category),
        "first_five_held_in_category": least(n_in_category, lit(5)),
        "share_held_in_category": n_in_category / col("n_held"),
        "fit_unknown": col("user_key").isNull() | col("category").isNull(),
    }
