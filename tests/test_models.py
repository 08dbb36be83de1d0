"""Tests for machine learning models on held-out data."""

import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from basketry.models import logistic
from basketry.models.repurchase import predict_repurchases
from basketry.models.topics import fit_basket_topics
from basketry.operators.purchases import purchases
from basketry.plans.sizing import create_local_df
from basketry.queries.sql_parts import USERS, build_query
from basketry.sources.tables import read_table
from tests.agreement import fetch_sql_rows
from tests.plain import make_items_df, random_baskets, collect_sorted_rows


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    num_positives = int(np.sum(labels))
    return (ranks[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def expected_metrics(scores, labels):
    metrics = {
        "auc": area_under_curve(scores, labels),
        "mean_probability": scores.mean(),
        "rate": labels.mean(),
    }
    return pytest.approx({"rows": len(labels), **metrics}, abs=0.002)


def holdings(folder):
    return dict(
        fetch_sql_rows(
            folder,
            build_query(USERS, "SELECT user_key, items FROM users WHERE well_formed"),
        )
    )


def test_classification_metrics(spark):
    rows = [(0.9, True), (0.5, True), (0.5, False), (0.1, False), (0.7, None)]
    metrics = logistic.compute_metrics(
        create_local_df(spark, rows, "probability double, outcome boolean"),
        col("outcome"),
    )
    assert metrics == pytest.approx(
        {"rows": 4, "auc": 0.875, "mean_probability": 0.5, "rate": 0.5}
    )


def test_repurchase_predictions_have_no_leakage_from_target_week(
    spark, awkward_warehouse, tmp_path
):
    purchases_df = purchases(
        read_table(spark, awkward_warehouse, "purchase_log"), with_user=True
    )
    cutoff = datetime(2025, 4, 21)
    full_df = predict_repurchases(purchases_df, cutoff.date(), f"{tmp_path}/full")
    history_df = predict_repurchases(
        purchases_df.where(col("event_at") < str(cutoff)),
        cutoff.date(),
        f"{tmp_path}/history",
    )
    full_scores, history_scores = (
        {row[:2]: row.probability for row in df.collect()}
        for df in (full_df, history_df)
    )
    assert full_scores == pytest.approx(history_scores, abs=1e-9)

    rows = collect_sorted_rows(purchases_df, "user_key", "item", "event_at")
    target_week_pairs = {row[:2] for row in rows if 0 <= (row[2] - cutoff).days < 7}
    expected = sorted(
        {(*row[:2], row[:2] in target_week_pairs) for row in rows if row[2] < cutoff}
    )
    assert collect_sorted_rows(full_df, "user_key", "item", "bought_again") == expected


def test_topic_model_recovers_synthetic_topics(spark):
    baskets = [
        [item + offset for item in basket]
        for offset in (0, 100)
        for basket in random_baskets(offset, 150, 12, 12)
    ]
    shares_df, topics_df = fit_basket_topics(
        make_items_df(spark, [*baskets, [9_999]]), 2, 0.02
    )
    item_groups_by_topic = {
        row.topic: {item // 100 for item in row["items"]} for row in topics_df.collect()
    }
    assert sorted(map(tuple, item_groups_by_topic.values())) == [(0,), (1,)]

    shares_pdf = shares_df.toPandas().pivot(
        index="basket_id", columns="topic", values="share"
    )
    assert shares_pdf.sum(axis=1).to_numpy() == pytest.approx(np.ones(len(baskets) + 1))
    assert all(
        item_groups_by_topic[shares_pdf.loc[basket_id].idxmax()] == {items[0] // 100}
        for basket_id, items in enumerate(baskets)
        if items
    )
