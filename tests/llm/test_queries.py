"""Test the built-in corpus reports and the pipeline on the sample warehouse, edge-case tables and empty tables."""

import subprocess
import sys
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

import corpus_pipeline
from basketry.llm import queries, queries_sql
from basketry.llm.toxicity import ToxicityModel
from basketry.plans.lineage import materialize_table
from tests.agreement import assert_tables_equal
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.llm.test_language_model import ReferenceLanguageModel, assert_scores
from tests.llm.test_simhash import reference_duplicate_groups

TABLES = ("documents", "labels", "embeddings", "pages")


def table(folder: str, name: str) -> pa.Table:
    return pq.read_table(f"{folder}/{name}.parquet")


def texts(folder: str) -> list[tuple]:
    return [
        (row["doc_id"], row["text"]) for row in table(folder, "documents").to_pylist()
    ]


def is_held_out(doc_id: int, n_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % n_folds == 0


@pytest.fixture(scope="module")
def awkward_corpus(small_warehouse, tmp_path_factory) -> str:
    """Extend the small tables with synthetic edge cases: nulls, duplicates and a date without zero padding."""
    folder = tmp_path_factory.mktemp("corpus")
    tables = {name: table(small_warehouse, name) for name in TABLES}
    vector = tables["embeddings"]["embedding"][0].as_py()
    html = tables["pages"]["html"][0].as_py()
    extra_rows = {
        "documents": [
            {"doc_id": n, "text": text}
            for n, text in [*EDGE_CASE_DOCUMENTS, (9100, "born on 1.1.2001")]
        ],
        "labels": [
            {"doc_id": 9001, "toxic": 1},
            {"doc_id": 9002},
            {"doc_id": 7777, "toxic": 1},
        ],
        "embeddings": [
            {
                "vec_id": 9000 + n,
                "embedding": [vector[0] + 0.3 * (n // 2), *vector[1:]],
                "label": n % 5 or None,
            }
            for n in range(40)
        ]
        + [
            {"vec_id": 8000 + n, "embedding": [vector, None][n % 2], "label": 1}
            for n in range(6)
        ],
        "pages": [
            {"page_id": 9000 + n, "html": [None, "", html][n % 3]} for n in range(7)
        ],
    }
    for name, base_table in tables.items():
        combined_table = pa.concat_tables(
            [base_table, pa.Table.from_pylist(extra_rows[name], base_table.schema)]
        )
        pq.write_table(combined_table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def empty_corpus(small_warehouse, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty-corpus")
    for name in TABLES:
        pq.write_table(
            table(small_warehouse, name).slice(0, 0), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize("name", ["embedding_duplicates", "archived_pages"])
def test_report_matches_reference_sql(spark, awkward_corpus, name):
    with duckdb.connect() as connection:
        for view in TABLES:
            connection.register(view, table(awkward_corpus, view))
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_tables_equal(
        getattr(queries, name)(spark, awkward_corpus).toArrow(), expected
    )


def test_language_model_beats_unigram_baseline_on_held_out_fold(
    spark, medium_warehouse
):
    rows = texts(medium_warehouse)
    scores_df = queries.language_model_scores(spark, medium_warehouse)
    reference_model = ReferenceLanguageModel(
        [text for doc_id, text in rows if not is_held_out(doc_id, 10)], 3
    )
    assert_scores(
        collect_sorted_rows(scores_df.drop("held_out", "train_tokens")),
        reference_model,
        rows,
    )
    for row in scores_df.collect():
        assert (row.held_out, row.train_tokens) == (
            is_held_out(row.doc_id, 10),
            reference_model.totals[()],
        )
    assert (
        np.mean(
            [
                row.score > row.base_score
                for row in scores_df.filter("held_out").collect()
            ]
        )
        > 0.9
    )


def test_toxicity_recall_and_precision_on_held_out_labels(spark, sample_warehouses):
    folder = f"{sample_warehouses}/sf0.1"
    scores_df = queries.toxicity_scores(spark, folder).filter("held_out")
    labelled_df = scores_df.join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    ).select("predicted", "toxic")
    predicted, toxic = np.array(labelled_df.collect(), bool).T
    assert predicted[toxic].mean() > 0.9 and toxic[predicted].mean() > 0.95


def test_fingerprints_are_formatted_as_unsigned_hex(spark, awkward_corpus):
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", group_id)
        for doc_id, fingerprint, group_id in reference_duplicate_groups(
            texts(awkward_corpus), 2
        )
    ]
    assert (
        collect_sorted_rows(queries.simhash_duplicates(spark, awkward_corpus))
        == expected
    )


def test_pipeline_stages_transform_rows_and_preserve_schema(spark, awkward_corpus):
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{awkward_corpus}/documents.parquet")
    )
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize_table(stage(spark, stage_dfs[-1], awkward_corpus)))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    _, non_toxic, deduplicated, pseudonymized = (
        collect_sorted_rows(df.select("doc_id", "text")) for df in stage_dfs[:-1]
    )

    expected_non_toxic = (
        queries.toxicity_scores(spark, awkward_corpus).filter("predicted = 0").collect()
    )
    assert sorted(doc_id for doc_id, _ in non_toxic) == sorted(
        row.doc_id for row in expected_non_toxic
    )
    assert len(deduplicated) < len(non_toxic) < docs_df.count()
    assert [doc_id for doc_id, _ in deduplicated] == [
        doc_id
        for doc_id, _, group_id in reference_duplicate_groups(non_toxic, 2)
        if doc_id == group_id
    ]
    expected_text_by_id = {
        row.doc_id: row.text
        for row in queries.pseudonymized_documents(spark, awkward_corpus).collect()
    }
    assert (
        deduplicated
        != pseudonymized
        == [(doc_id, expected_text_by_id[doc_id]) for doc_id, _ in deduplicated]
    )
    assert stage_dfs[3].filter("n_chars != length(text)").isEmpty()
    assert sorted(
        row.doc_id for row in stage_dfs[4].filter("piece = 0").collect()
    ) == sorted(doc_id for doc_id, _ in pseudonymized)
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, awkward_corpus)
    ) == collect_sorted_rows(stage_dfs[4])


def test_pipeline_on_empty_tables(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_pseudonyms_use_secret_from_session_config(
    spark, small_warehouse, configure, caplog
):
    default_rows = collect_sorted_rows(
        queries.pseudonymized_documents(spark, small_warehouse).filter("n_replaced > 0")
    )
    assert queries.SECRET_SETTING in caplog.text
    configure(queries.SECRET_SETTING, "made up for the test")
    custom_rows = collect_sorted_rows(
        queries.pseudonymized_documents(spark, small_warehouse).filter("n_replaced > 0")
    )
    assert default_rows and all(
        default[0] == custom[0] and default[1] != custom[1]
        for default, custom in zip(default_rows, custom_rows, strict=True)
    )


def test_models_unpickle_on_executors_without_package_installed(tmp_path):
    pickled_models = cloudpickle.dumps(
        [queries.load_byte_pair_codec(), ToxicityModel((), (), 0.0)]
    )
    load_script = "import pickle, sys; sys.modules['basketry'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", load_script],
        input=pickled_models,
        cwd=tmp_path,
        check=True,
    )
