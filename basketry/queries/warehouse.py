"""Accessors that load warehouse tables with the schemas the operators expect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketry.functions.formats import normalize_label
from basketry.operators.mining import frequent_itemsets
from basketry.operators.pairs import build_item_links
from basketry.operators.parsing import parse_baskets, parse_users
from basketry.operators.rules import association_rules, filter_valid_rules
from basketry.sources.stores import load_itemsets
from basketry.sources.tables import read_table, read_text_table, table_path

# Minimum fraction and minimum number of baskets that must contain both items for them to be linked.
LINK_SUPPORT, LINK_MIN_COUNT = 0.002, 5


class Warehouse:
    """Reader for a directory of the tables declared in `basketry.sources.tables`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def table(self, name: str) -> DataFrame:
        """Read a table as stored."""
        return read_table(self._spark, self._folder, name)

    def texts(self, name: str) -> DataFrame:
        """Read a text-heavy table, repartitioning it for parallelism if needed."""
        return read_text_table(self._spark, self._folder, name)

    def baskets(self) -> DataFrame:
        """Return the parsed baskets that are valid for mining."""
        return parse_baskets(self.texts("basket_lines"))

    def users(self) -> DataFrame:
        """Return every user with the set of items they hold."""
        return parse_users(self.texts("user_lines"))

    def rules(self) -> DataFrame:
        """Return the stored rules that are valid for serving."""
        return filter_valid_rules(self.table("stored_rules"))

    def mined_rules(self) -> DataFrame:
        """Mine association rules from the baskets using the default thresholds."""
        return association_rules(frequent_itemsets(self.baskets()))

    def stored_itemsets(self) -> DataFrame:
        """Load the itemset store without validation."""
        return load_itemsets(self._spark, table_path(self._folder, "stored_itemsets"))

    def links(self) -> DataFrame:
        """Return the edges of the co-purchase graph."""
        return build_item_links(self.baskets(), LINK_SUPPORT, LINK_MIN_COUNT)

    def categories(self) -> DataFrame:
        """Return ``item, category`` for categorized catalog items, with labels trimmed and case-normalized."""
        catalog = self.table("item_catalog")
        return catalog.select(
            col("item_id").alias("item"), normalize_label("category").alias("category")
        ).dropna()
