"""Market-basket analytics on Spark: frequent itemsets, association rules and recommendations.

The core pipeline API is exported here. In the subpackages, `operators` and `models` transform DataFrames,
`sources` handles I/O, `jobs` and `streaming` combine these into pipelines, and `queries` provides prebuilt reports.
"""

from basketry.operators.baskets import to_baskets
from basketry.operators.mining import frequent_itemsets
from basketry.operators.recommend import Recommender, match_rules, recommend
from basketry.operators.rules import association_rules
from basketry.sources.basket_files import read_baskets, read_users

__all__ = [
    "Recommender",
    "association_rules",
    "frequent_itemsets",
    "match_rules",
    "read_baskets",
    "read_users",
    "recommend",
    "to_baskets",
]
