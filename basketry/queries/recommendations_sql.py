"""The recommendation reports in DuckDB SQL."""

from basketry.queries.sql_parts import (
    BASKETS,
    PURCHASES,
    STORED_RULES,
    USERS,
    best_matches,
    derived_rules_cte,
    antecedent_join,
    itemsets,
    build_query,
)

_MINED_RULE_CTES = (BASKETS, USERS, itemsets(), derived_rules_cte())
_STORED_RULE_CTES = (USERS, STORED_RULES, best_matches())

BRAND_RECOMMENDATIONS = build_query(
    """
    users AS MATERIALIZED (
        SELECT o_custkey AS user_key, list(DISTINCT try_cast(substr(p_brand, 7) AS BIGINT)) AS items
        FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN part ON p_partkey = l_partkey
        WHERE o_custkey IS NOT NULL AND regexp_full_match(p_brand, 'Brand#[0-9]{1,9}') GROUP BY o_custkey)""",
    itemsets("users", support=0.5),
    derived_rules_cte(),
    best_matches(),
    "SELECT user_key AS custkey, coalesce(item, 0) AS item, confidence FROM best",
)

RECOMMEND = build_query(
    *_MINED_RULE_CTES, best_matches(), "SELECT user_key, item, confidence FROM best"
)

MATCH_RULES = build_query(
    *_STORED_RULE_CTES,
    "SELECT user_key, rule_id, consequent, confidence FROM best_matches",
)

RECOMMEND_WITH_REASON = build_query(
    *_STORED_RULE_CTES,
    "SELECT user_key, item, confidence, rule_id, array_to_string(antecedent, ' ') AS antecedent FROM best",
)

RECOMMEND_TOP_K = build_query(
    *_MINED_RULE_CTES,
    best_matches(),
    "offered AS (SELECT user_key, consequent AS item, max(confidence) AS confidence FROM best_matches GROUP BY ALL)",
    """
    SELECT user_key, item,
        (row_number() OVER (PARTITION BY user_key ORDER BY confidence DESC, item::VARCHAR) - 1)::INTEGER AS position,
        confidence
    FROM offered QUALIFY position < 5""",
)

RECOMMEND_IN_STOCK = build_query(
    USERS,
    STORED_RULES,
    """
    available AS (SELECT item_id AS item FROM item_catalog WHERE in_stock),
    sellable AS (FROM rules WHERE consequent IN (FROM available)),
    popularity AS (SELECT item, count(*) AS holders FROM holdings JOIN available USING (item) GROUP BY item)""",
    best_matches(rules="sellable"),
    """
    fallback AS (
        SELECT user_key, arg_min(item, (-holders, item)) AS item
        FROM users JOIN popularity ON NOT list_contains(items, item)
        WHERE user_key IN (SELECT user_key FROM best WHERE item IS NULL) GROUP BY user_key)""",
    """
    SELECT user_key, coalesce(b.item, f.item) AS item, confidence,
        CASE WHEN b.item IS NOT NULL THEN 'rule' WHEN f.item IS NOT NULL THEN 'popular' ELSE 'none' END AS source
    FROM best b LEFT JOIN fallback f USING (user_key)""",
)

ITEM_AUDIENCE = build_query(
    *_STORED_RULE_CTES,
    "members AS (SELECT consequent AS item, user_key, max(confidence) AS confidence FROM best_matches GROUP BY ALL)",
    """
    SELECT item, user_key,
        (row_number() OVER (PARTITION BY item ORDER BY confidence DESC, user_key) - 1)::INTEGER AS position,
        confidence, count(*) OVER (PARTITION BY item) AS audience_size
    FROM members QUALIFY position < 100""",
)

RULE_USAGE = build_query(
    *_STORED_RULE_CTES,
    f"held AS (SELECT rule_id FROM {antecedent_join('users')})",
    """
    SELECT rule_id,
        (SELECT count(*) FROM held h WHERE h.rule_id = r.rule_id) AS holders,
        (SELECT count(*) FROM best_matches m WHERE m.rule_id = r.rule_id) AS matched,
        (SELECT count(*) FROM best b WHERE b.rule_id = r.rule_id) AS won
    FROM rules r""",
)

RULE_CLOSURE = build_query(
    USERS,
    STORED_RULES,
    f"""
    steps(user_key, items, gained, step) AS (
        SELECT user_key, items, []::BIGINT[], 0 FROM users
        UNION ALL
        SELECT user_key, list_concat(items, list(DISTINCT consequent)), list(DISTINCT consequent), step + 1
        FROM {antecedent_join("steps")}
        WHERE NOT list_contains(items, consequent) AND confidence >= 0.9::DOUBLE GROUP BY user_key, items, step)""",
    "SELECT user_key, unnest(gained) AS item, step AS gained_in FROM steps",
)

HOLDOUT_EVALUATION = build_query(
    *_MINED_RULE_CTES,
    """
    picked AS (
        SELECT *, items[1 + (user_key % len(items) + len(items)) % len(items)] AS hidden
        FROM users WHERE len(items) >= 2),
    reduced AS (SELECT user_key, hidden, list_filter(items, lambda item: item <> hidden) AS items FROM picked)""",
    best_matches("reduced"),
    "SELECT user_key, hidden, item, coalesce(item = hidden, false) AS hit FROM reduced JOIN best USING (user_key)",
)

RECOMMENDATION_UPTAKE = build_query(
    *_STORED_RULE_CTES,
    PURCHASES,
    "bought AS (SELECT DISTINCT user_key, item, true AS did_buy FROM user_purchases)",
    """
    SELECT item, count(*) AS users, count(did_buy) AS buyers, count(did_buy) / count(*) AS uptake
    FROM best LEFT JOIN bought USING (user_key, item) WHERE item IS NOT NULL GROUP BY item""",
)
