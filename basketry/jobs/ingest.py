"""Ingestion jobs that convert point-of-sale scans to basket files, and basket files to tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from basketry.functions.formats import format_items
from basketry.operators.purchases import build_receipt_baskets, find_invalid_scans
from basketry.plans.lineage import materialize
from basketry.sources.basket_files import read_baskets
from basketry.sources.tables import write_table
from basketry.sources.text import write_lines

log = logging.getLogger(__name__)


def import_baskets(
    spark: SparkSession,
    path: str,
    table_path: str,
    quarantine_path: str,
    *,
    as_strings: bool = False,
    strict: bool = False
) -> DataFrame:
    """Load a basket file into a Parquet table of typed item arrays and return that table."""
    baskets = read_baskets(
        spark, path, as_strings=as_strings, strict=strict, quarantine=quarantine_path
    )
    log.info("Imported %d baskets from %s", write_table(baskets, table_path), path)
    return spark.read.schema(baskets.schema).parquet(table_path)


def build_basket_file(scans: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Write a basket file with one line per receipt and return the receipts with their ``line`` column."""
    receipts = materialize(
        build_receipt_baskets(scans).withColumn("line", format_items("items"))
    )
    n_written = write_lines(receipts.select("line"), path)
    n_invalid = write_table(find_invalid_scans(scans), quarantine_path)
    log.info(
        "Wrote %d baskets to %s and quarantined %d scans", n_written, path, n_invalid
    )
    return receipts
