"""The rule reports in DuckDB SQL."""

from basketry.queries.sql_parts import (
    BASKETS,
    CATEGORIES,
    STORED_ITEMSETS,
    STORED_RULES,
    USERS,
    best_matches,
    derived_rules_cte,
    itemsets,
    build_query,
)

_SIDES = "array_to_string(r.antecedent, ' ') AS antecedent, r.consequent"

RULE_CANDIDATES = build_query(
    STORED_ITEMSETS, derived_rules_cte(), f"SELECT {_SIDES}, freq FROM candidates r"
)

ASSOCIATION_RULES = build_query(
    BASKETS,
    itemsets(),
    derived_rules_cte(),
    f"SELECT {_SIDES}, confidence FROM rules r",
)

ASSOCIATION_RULE_METRICS = build_query(
    BASKETS,
    itemsets(),
    derived_rules_cte(),
    f"""
    SELECT {_SIDES}, r.freq, r.freq / n AS support, confidence,
        r.freq * n / (antecedent_freq * c.freq) AS lift,
        (r.freq * n - antecedent_freq * c.freq) / (n * n) AS leverage,
        antecedent_freq * (n - c.freq) / nullif(n * (antecedent_freq - r.freq), 0) AS conviction
    FROM rules r JOIN item_counts c ON c.item = r.consequent""",
)

VALIDATE_RULES = """
    SELECT rule_id, CASE
        WHEN coalesce(len(antecedent), 0) = 0 THEN 'no_antecedent'
        WHEN list_count(antecedent) < len(antecedent) OR consequent IS NULL THEN 'null_item'
        WHEN list_contains(antecedent, consequent) THEN 'overlap'
        WHEN confidence IS NULL OR isnan(confidence) OR confidence NOT BETWEEN 0 AND 1 THEN 'bad_confidence'
        END AS reason
    FROM stored_rules WHERE reason IS NOT NULL"""

RANK_RULES = build_query(
    STORED_RULES,
    f"""
    SELECT rule_id,
        row_number() OVER (ORDER BY confidence DESC, consequent::VARCHAR, r.antecedent, rule_id) - 1 AS position,
        {_SIDES}, confidence
    FROM rules r""",
)

PRUNE_REDUNDANT_RULES = build_query(
    STORED_ITEMSETS,
    derived_rules_cte(),
    f"""
    SELECT {_SIDES}, confidence FROM rules r ANTI JOIN rules s
        ON s.consequent = r.consequent AND s.confidence >= r.confidence
        AND len(s.antecedent) < len(r.antecedent) AND list_has_all(r.antecedent, s.antecedent)""",
)

RULE_BACKTEST = build_query(
    BASKETS,
    "early AS (FROM baskets WHERE sold_at < TIMESTAMP '2025-02-17')",
    "late AS (FROM baskets WHERE sold_at >= TIMESTAMP '2025-02-17')",
    itemsets("early"),
    derived_rules_cte(),
    f"""
    SELECT {_SIDES}, confidence, count(items) AS test_held,
        count(*) FILTER (list_contains(items, consequent)) AS test_confirmed,
        test_confirmed / nullif(test_held, 0) AS test_confidence
    FROM rules r LEFT JOIN late ON list_has_all(items, r.antecedent) GROUP BY r.antecedent, consequent, confidence""",
)

THRESHOLD_SWEEP = build_query(
    BASKETS,
    USERS,
    itemsets(support=0.05),
    derived_rules_cte(0.6),
    best_matches(),
    """
    grid AS (
        SELECT support_permille, confidence_percent,
            greatest(1, ceil(support_permille / 1000 * (SELECT count(*) FROM baskets)))::BIGINT AS min_count
        FROM (VALUES (50), (92), (200), (300)) s(support_permille), (VALUES (60), (80), (90)) c(confidence_percent))""",
    """
    SELECT *,
        (SELECT count(*) FROM itemsets WHERE freq >= min_count) AS itemsets,
        (SELECT count(*) FROM rules WHERE freq >= min_count AND confidence >= confidence_percent / 100) AS rules,
        (SELECT count(DISTINCT user_key) FROM best_matches
            WHERE freq >= min_count AND confidence >= confidence_percent / 100) AS users_served
    FROM grid""",
)

CATEGORY_RULES = build_query(
    BASKETS,
    CATEGORIES,
    """
    generalized AS (
        SELECT list_distinct(list(category)) AS items
        FROM entries LEFT JOIN categories USING (item) GROUP BY basket_id)""",
    itemsets("generalized"),
    derived_rules_cte(),
    "SELECT array_to_string(antecedent, '|') AS antecedent, consequent, freq, confidence FROM rules",
)

EVENT_TYPE_RULES = build_query(
    """
    days AS (
        SELECT list(DISTINCT event_type) AS items FROM events
        WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL GROUP BY user_id, ts::DATE)""",
    itemsets("days"),
    derived_rules_cte(0.3),
    "SELECT array_to_string(antecedent, ',') AS antecedent, consequent, freq, confidence FROM rules",
)
