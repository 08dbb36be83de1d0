"""Rule-based recommendations. A rule *matches* a user who has all its antecedent items but not its consequent."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    explode,
    explode_outer,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from basketry.functions.sets import Item, filter_elements_in
from basketry.functions.thresholds import validate_positive
from basketry.kernels.matching import first_matches
from basketry.operators.containment import PatternIndex
from basketry.operators.items import item_counts, rank_items
from basketry.operators.rules import (
    RULE_COLUMNS,
    RULE_SIDES,
    recommendation_order,
    rule_priority,
    deduplicate_rules,
)
from basketry.plans.lanes import (
    apply_in_lanes,
    choose_partition_count,
    hash_partition_id,
    choose_shard_count,
)
from basketry.plans.lineage import counted, materialize, materialize_table
from basketry.plans.ordering import top_k_per_group, with_sort_key
from basketry.plans.sizing import prepare_lookup, repartition_if_small

_DENSE_RULES_WORTH_BITMAPS = 20_000
# A rule is dense if all its items rank within this limit by rule count. A lane's bitmaps then take up to 64 MB.
_DENSE_ITEMS = 4_096
_USERS_PER_LANE = 65_536


class Recommender:
    """Ranks and indexes valid rules once, for reuse across any number of user tables.

    Ranking up front reduces finding the best match to a min aggregation on priority. Spark runs it in the same stage
    as the join, so the matches themselves are never sorted or shuffled.

    Dense baskets produce millions of rules over the same few items, so a join would emit thousands of matches per
    user only to keep a few. Such rules are instead evaluated in priority order against user bitmaps, stopping once
    each user has enough matches.

    ``carried`` lists rule columns to pass through in addition to antecedent, consequent, confidence and ID.
    ``min_lanes`` sets the minimum number of bitmap tasks, overriding the default of one per core.
    """

    def __init__(
        self,
        rules: DataFrame,
        carried: Sequence[str] = (),
        min_lanes: int | None = None,
    ):
        self._min_lanes = min_lanes
        self._rules = rules.select(
            [
                name
                for name in ("rule_id", *RULE_COLUMNS, *carried)
                if name in rules.columns
            ]
        )
        ranked_rules = with_sort_key(
            deduplicate_rules(self._rules), rule_priority(self._rules), "priority"
        )
        self._index = PatternIndex(ranked_rules, "antecedent", tested="consequent")
        self._sparse = self._index
        self._dense = None
        self._dense_items = []
        self._n_dense = 0
        if self._index.rows > _DENSE_RULES_WORTH_BITMAPS:
            self._split_off_dense_rules()

    @property
    def n_rules(self) -> int:
        """The number of rules after deduplicating on antecedent and consequent."""
        return self._index.rows

    def items(self) -> DataFrame:
        """Return every distinct ``item`` that appears in a rule. Other items do not affect recommendations."""
        return self._index.patterns.select(
            explode(_rule_items()).alias("item")
        ).distinct()

    def recommend(
        self, users: DataFrame, key: str = "user_key", default: Item | None = None
    ) -> DataFrame:
        """Replace each user's ``items`` with the ``item`` and ``confidence`` of their best match.

        A user without a match gets ``default`` and a null confidence.
        """
        group_columns = [column for column in users.columns if column != "items"]
        item = coalesce(min_by("consequent", "priority"), lit(default)).alias("item")
        return (
            self._contenders(users, key)
            .groupBy(group_columns)
            .agg(item, F.max("confidence").alias("confidence"))
        )

    def best_rules(self, users: DataFrame, key: str = "user_key") -> DataFrame:
        """Return each user's key with all columns of their best rule, or nulls if no rule matches."""
        return (
            self._best_priority(users, key)
            .join(self._index.lookup(), "priority", "left")
            .drop("priority")
        )

    def offers(
        self, users: DataFrame, key: str = "user_key", k: int | None = None
    ) -> DataFrame:
        """Return every candidate ``item`` per user, with its best rule's columns except antecedent and consequent.

        With ``k``, return only each user's top ``k`` items and their ``position``.
        """
        matches = self._contenders(users.select(key, "items"), key, k).dropna(
            subset="priority"
        )
        metadata_columns = (
            name for name in self._rules.columns if name not in RULE_SIDES
        )
        best_matches = matches.groupBy(key, col("consequent").alias("item"))
        best_matches = best_matches.agg(
            *(min_by(name, "priority").alias(name) for name in metadata_columns)
        )
        return (
            best_matches
            if k is None
            else top_k_per_group(best_matches, [key], recommendation_order(), k)
        )

    def best_confidences(
        self, users: DataFrame, subsets: dict[str, Column], key: str = "user_key"
    ) -> DataFrame:
        """Return each user's highest match confidence for each named rule filter in ``subsets``."""
        matches = self._contenders(
            users.select(key, "items"), key, subsets=list(subsets.values())
        )
        max_confidences = (
            F.max(when(condition, col("confidence"))).alias(name)
            for name, condition in subsets.items()
        )
        return matches.groupBy(key).agg(*max_confidences)

    def usage(self, users: DataFrame, key: str = "user_key") -> DataFrame:
        """Count users per rule: ``holders`` (have the antecedent), ``matched`` (match it), ``won`` (best match)."""
        # Aggregate one join both per rule and per user. Each per-user row then adds one to its best rule's `won`.
        match_stats = (
            self._index.join(users.select(key, "items"), key)
            .select(
                key,
                "priority",
                when(_lacks_consequent(), col("priority")).alias("match"),
            )
            .groupingSets([["priority"], [key]], "priority", key)
            .agg(
                F.count("*").alias("holders"),
                F.count("match").alias("matched"),
                F.min("match").alias("best"),
            )
        )
        is_rule_level = col("priority").isNotNull()
        rule_stats = match_stats.groupBy(
            coalesce("priority", "best").alias("priority")
        ).agg(
            *(
                F.sum(when(is_rule_level, col(name))).alias(name)
                for name in ("holders", "matched")
            ),
            count_if(~is_rule_level).alias("won"),
        )
        rule_struct = struct(self._rules.columns)
        unique_rules = self._index.patterns.select(
            *RULE_SIDES, "priority", rule_struct.alias("strongest")
        )
        unique_rules = unique_rules.join(rule_stats, "priority")
        best_match_count = when(rule_struct == col("strongest"), col("won"))
        usage = self._rules.join(unique_rules, RULE_SIDES, "left").withColumn(
            "won", best_match_count
        )
        count_columns = ["holders", "matched", "won"]
        return usage.select(*self._rules.columns, *count_columns).fillna(
            0, count_columns
        )

    def _best_priority(self, users: DataFrame, key: str) -> DataFrame:
        return (
            self._contenders(users.select(key, "items"), key)
            .groupBy(key)
            .agg(F.min("priority").alias("priority"))
        )

    def _split_off_dense_rules(self) -> None:
        rules = self._index.patterns.withColumn("sides", _rule_items())
        rules_per_item = (
            rules.select(explode("sides").alias("item")).groupBy("item").count()
        )
        self._dense_items = [
            row.item
            for row in rules_per_item.orderBy(desc("count"), "item").take(_DENSE_ITEMS)
        ]
        columns = ["priority", *self._rules.columns]
        if len(self._dense_items) < _DENSE_ITEMS:
            # All items fit within the limit, so every rule is dense and no filter or copy is needed.
            dense_rules, self._n_dense, sparse_rules = (
                rules.select(columns),
                self.n_rules,
                rules.limit(0),
            )
        else:
            is_dense = size(filter_elements_in("sides", self._dense_items)) == size(
                "sides"
            )
            dense_rules, self._n_dense = counted(rules.filter(is_dense).select(columns))
            sparse_rules = rules.filter(~is_dense)
        if self._n_dense > _DENSE_RULES_WORTH_BITMAPS:
            self._dense, self._sparse = dense_rules, PatternIndex(
                sparse_rules.drop("sides"), "antecedent", tested="consequent"
            )

    def _sparse_matches(self, users: DataFrame, key: str) -> DataFrame:
        return self._sparse.join(users, key, _lacks_consequent(), outer=True).drop(
            "items"
        )

    def _contenders(
        self,
        users: DataFrame,
        key: str,
        k: int | None = 1,
        subsets: Sequence[Column] = (),
    ) -> DataFrame:
        """Return at least one row per user, including the best matches for their top ``k`` items in each subset."""
        if self._dense is None:
            return self._sparse_matches(users, key)
        pruned_users, n_users = counted(
            users.withColumn("items", filter_elements_in("items", self._dense_items))
        )
        # Without sparse rules the join only lists the users, so reuse the materialized copy to avoid recomputation.
        matches = self._sparse_matches(
            users if self._sparse.rows else pruned_users, key
        )
        n_lanes = choose_partition_count(
            users.sparkSession, n_users, _USERS_PER_LANE, self._min_lanes
        )
        match_dense_rules = partial(
            apply_in_lanes,
            pruned_users.withColumn("lane", hash_partition_id(key, n_lanes)),
            kernel=partial(first_matches, columns=matches.columns, k=k),
            schema=", ".join(f"`{name}` {dtype}" for name, dtype in matches.dtypes),
            lanes=n_lanes,
            shards=choose_shard_count(self._n_dense),
        )
        rule_sets = [self._dense.filter(condition) for condition in subsets] or [
            self._dense
        ]
        return reduce(DataFrame.union, map(match_dense_rules, rule_sets), matches)


def recommend(
    users: DataFrame,
    rules: DataFrame,
    key: str = "user_key",
    default: Item | None = None,
) -> DataFrame:
    """Return one row per user with the key and the ``item`` and ``confidence`` of the best matching rule."""
    return Recommender(rules).recommend(users.select(key, "items"), key, default)


def match_rules(users: DataFrame, rules: DataFrame, key: str = "user_key") -> DataFrame:
    """Return the user key and rule columns for every match, not only the best."""
    return (
        PatternIndex(rules, "antecedent")
        .join(users.select(key, "items"), key, _lacks_consequent())
        .drop("items")
    )


def candidate_items(
    users: DataFrame, rules: DataFrame, key: str = "user_key"
) -> DataFrame:
    """Return every candidate ``item`` per user, with the highest ``confidence`` among its matching rules."""
    return Recommender(rules.select(RULE_COLUMNS)).offers(users, key)


def recommend_top_k(
    users: DataFrame, rules: DataFrame, k: int, key: str = "user_key"
) -> DataFrame:
    """Return each user's top ``k`` `candidate_items` with their ``position``."""
    validate_positive("k", k)
    return Recommender(rules.select(RULE_COLUMNS)).offers(users, key, k)


def item_audiences(
    users: DataFrame, rules: DataFrame, k: int, key: str = "user_key"
) -> DataFrame:
    """Return each item's top ``k`` users by confidence, with the total candidate user count as ``audience_size``."""
    candidates = materialize(candidate_items(users, rules, key))
    audience_sizes = candidates.groupBy("item").agg(F.count("*").alias("audience_size"))
    return top_k_per_group(candidates, ["item"], [desc("confidence"), key], k).join(
        audience_sizes, "item"
    )


def recommend_available(
    users: DataFrame, rules: DataFrame, available: DataFrame, key: str = "user_key"
) -> DataFrame:
    """Recommend only items in ``available``, falling back to the most popular one the user lacks if no rule matches.

    ``source`` records the origin of the recommendation: ``rule``, ``popular`` or ``none``.
    """
    users = materialize(users.select(key, "items"))
    eligible_rules = rules.join(
        available.select(col("item").alias("consequent")), "consequent", "left_semi"
    )
    recommendations = materialize(recommend(users, eligible_rules, key))
    unmatched_users = users.join(
        recommendations.filter(col("item").isNull()), key, "left_semi"
    )
    ranking = prepare_lookup(
        rank_items(item_counts(users).join(available, "item", "left_semi")).drop("freq")
    )
    fallback = _get_top_missing_item(unmatched_users, ranking, key).withColumn(
        "source", when(col("item").isNull(), "none").otherwise("popular")
    )
    matched = recommendations.filter(col("item").isNotNull()).withColumn(
        "source", lit("rule")
    )
    return matched.unionByName(fallback, allowMissingColumns=True)


def rule_closure(
    users: DataFrame, rules: DataFrame, key: str = "user_key"
) -> DataFrame:
    """Apply matching rules to a fixed point, returning each user's inferred items and their ``gained_in`` step.

    Each step processes only the users who gained an item in the previous step.
    """
    index = PatternIndex(rules.select(RULE_SIDES).distinct(), "antecedent")
    active_users = materialize(users.select(key, "items"))
    step_results = []
    for step in count(1):
        new_items = (
            index.join(active_users, key, _lacks_consequent())
            .groupBy(key)
            .agg(collect_set("consequent").alias("new"))
        )
        updated_users, n_updated = counted(
            active_users.join(new_items, key), materialize_table
        )
        step_results.append(
            updated_users.select(
                key, explode("new").alias("item"), lit(step).alias("gained_in")
            )
        )
        if not n_updated:
            break
        active_users = repartition_if_small(
            updated_users.select(key, concat("items", "new").alias("items")),
            n_updated,
            key,
        )
    return reduce(DataFrame.union, step_results)


def _rule_items() -> Column:
    return array_append("antecedent", col("consequent"))


def _lacks_consequent() -> Column:
    return ~array_contains("items", col("consequent"))


def _get_top_missing_item(users: DataFrame, ranking: DataFrame, key: str) -> DataFrame:
    """Return each user's top-ranked missing item, found as the first gap in the sorted ranks of their items."""
    user_items = users.select(key, explode_outer("items").alias("item")).join(
        ranking, "item", "left"
    )
    ranks = sort_array(collect_list("item_rank"))
    first_missing_rank = size(F.filter(ranks, lambda rank, index: rank == index))
    return (
        user_items.groupBy(key)
        .agg(first_missing_rank.alias("item_rank"))
        .join(ranking, "item_rank", "left")
        .select(key, "item")
    )
