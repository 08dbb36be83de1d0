"""DuckDB SQL equivalents of the queries on stored results."""

from basketry.queries.sql_parts import (
    BASKETS,
    PURCHASES,
    PARSEABLE_RESULTS,
    STORED_ITEMSETS,
    STORED_RULES,
    USERS,
    best_matches,
    derived_rules_cte,
    itemsets,
    build_query,
)

_SIDES = "array_to_string(antecedent, ' ') AS antecedent, consequent"

ITEMSET_STORE = build_query(
    STORED_ITEMSETS, "SELECT array_to_string(items, ' ') AS items, freq FROM itemsets"
)

RULE_STORE = build_query(
    STORED_RULES, f"SELECT rule_id, {_SIDES}, confidence FROM rules"
)

RULES_JOB = build_query(
    STORED_ITEMSETS, derived_rules_cte(), f"SELECT {_SIDES}, confidence FROM rules"
)

AUDIT_ITEMSET_STORE = build_query(
    STORED_ITEMSETS,
    derived_rules_cte(),
    f"""
    SELECT {_SIDES}, c.freq, s.freq AS antecedent_freq,
        CASE WHEN s.freq IS NULL THEN 'missing_subset' ELSE 'count_above_subset' END AS problem
    FROM candidates c LEFT JOIN itemsets s ON s.items = c.antecedent WHERE s.freq IS NULL OR c.freq > s.freq""",
)

EXPORT_ITEMSETS = build_query(
    STORED_ITEMSETS,
    """
    lines(style, line) AS (
        SELECT 'counted', array_to_string(itemset, ' ') || ': ' || freq FROM usable
        UNION ALL SELECT 'bare', array_to_string(itemset, ' ') FROM usable
        UNION ALL SELECT 'braces', '{' || array_to_string(itemset, ',') || '}: ' || freq FROM usable)""",
    """
    SELECT style,
        CASE WHEN style <> 'braces' THEN row_number() OVER (PARTITION BY style ORDER BY line) - 1 END AS position, line
    FROM lines""",
)

EXPORT_RULES = build_query(
    STORED_RULES,
    r"""
    spelled AS (
        SELECT *, list_transform(range(1, 17), lambda digits: printf('%.' || digits || 'E', confidence)) AS forms,
            regexp_replace(list_filter(forms, lambda form: form::DOUBLE = confidence)[1], 'E-0*', 'E-') AS tiny
        FROM rules)""",
    """
    SELECT '{' || array_to_string(antecedent, ',') || '} => {' || consequent || '}: '
        || CASE WHEN confidence > 0 AND confidence < 0.001 THEN tiny ELSE abs(confidence)::VARCHAR END AS line
    FROM spelled""",
)

EXPORT_RECOMMENDATIONS = build_query(
    USERS,
    STORED_RULES,
    best_matches(),
    "SELECT row_number() OVER (ORDER BY user_key) - 1 AS position, coalesce(item, 0)::VARCHAR AS line FROM best",
)

COMPARE_RESULTS = build_query(
    """
    lines AS (
        SELECT run_name, line,
            row_number() OVER (PARTITION BY run_name ORDER BY file_name, byte_offset) - 1 AS place,
            row_number() OVER (PARTITION BY run_name, line) AS occurrence
        FROM result_lines),
    trusted AS (FROM lines WHERE run_name = 'baseline'),
    runs AS (
        SELECT r.run_name, (SELECT count(*) FROM trusted) AS baseline_lines, count(*) AS run_lines,
            min(r.place) FILTER (r.line IS DISTINCT FROM opposite.line) AS difference, count(twin.place) AS paired
        FROM lines r
        LEFT JOIN trusted opposite ON opposite.place = r.place
        LEFT JOIN trusted twin ON twin.line IS NOT DISTINCT FROM r.line AND twin.occurrence = r.occurrence
        WHERE r.run_name <> 'baseline' GROUP BY r.run_name)""",
    """
    SELECT run_name,
        CASE WHEN baseline_lines <> run_lines THEN 'count_differs'
            WHEN difference IS NOT NULL THEN 'line_differs' ELSE 'equal' END AS verdict,
        baseline_lines, run_lines, CASE WHEN verdict = 'line_differs' THEN difference END AS first_difference,
        baseline_lines - paired AS only_baseline, run_lines - paired AS only_run
    FROM runs""",
)

DIFF_ITEMSET_EXPORTS = build_query(
    PARSEABLE_RESULTS,
    """
    sets AS (
        SELECT run_name, list_sort(list_distinct(string_split(split_part(body, ': ', 1), ' ')::BIGINT[])) AS members,
            max(split_part(body, ': ', 2)::BIGINT) AS freq
        FROM readable GROUP BY ALL),
    runs AS (SELECT DISTINCT run_name FROM result_lines WHERE run_name <> 'baseline'),
    expected AS (SELECT runs.run_name, members, freq FROM runs, sets WHERE sets.run_name = 'baseline'),
    seen AS (FROM sets WHERE run_name <> 'baseline')""",
    """
    SELECT run_name, array_to_string(members, ' ') AS items,
        CASE WHEN s.freq IS NULL THEN 'missing' WHEN e.freq IS NULL THEN 'extra' ELSE 'count' END AS change,
        e.freq AS baseline_freq, s.freq AS run_freq
    FROM expected e FULL JOIN seen s USING (run_name, members) WHERE e.freq IS DISTINCT FROM s.freq""",
)

INCREMENTAL_MINING = build_query(
    BASKETS,
    """
    stores AS (
        SELECT items, 'old' AS store FROM baskets WHERE received_at < TIMESTAMP '2025-03-24'
        UNION ALL SELECT items, 'new' FROM baskets)""",
    itemsets("stores", group="store"),
    """
    SELECT array_to_string(s.items, ' ') AS items,
        max(freq) FILTER (grp = 'old') AS old_freq, max(freq) FILTER (grp = 'new') AS new_freq,
        CASE WHEN old_freq IS NULL THEN 'insert' WHEN new_freq IS NULL THEN 'delete'
            WHEN old_freq <> new_freq THEN 'update' ELSE 'keep' END AS change
    FROM itemsets s GROUP BY s.items""",
)

MERGE_RULE_STORE = build_query(
    BASKETS,
    STORED_RULES,
    itemsets(),
    derived_rules_cte(name="fresh"),
    "served AS (SELECT antecedent, consequent, max(confidence) AS confidence FROM rules GROUP BY ALL)",
    f"""
    SELECT {_SIDES}, coalesce(f.confidence, s.confidence) AS confidence, s.confidence AS old_confidence,
        CASE WHEN s.confidence IS NULL THEN 'insert' WHEN f.confidence IS NULL THEN 'keep' ELSE 'update' END AS change
    FROM served s FULL JOIN fresh f USING (antecedent, consequent)""",
)

UPSERT_USER_ITEMS = build_query(
    USERS,
    """
    latest AS (
        SELECT user_key, item_id AS item, event_id, quantity FROM purchase_log
        WHERE user_key IS NOT NULL AND item_id IS NOT NULL AND quantity <> 0
        QUALIFY row_number() OVER (PARTITION BY user_key, item_id ORDER BY event_at DESC, event_id DESC) = 1)""",
    """
    SELECT user_key, item, event_id AS last_event_id FROM holdings FULL JOIN latest USING (user_key, item)
    WHERE coalesce(quantity, 1) > 0""",
)

REFRESH_RECOMMENDATIONS = build_query(
    USERS,
    STORED_RULES,
    PURCHASES,
    """
    bought AS (SELECT user_key, list(DISTINCT item) AS more FROM user_purchases GROUP BY user_key),
    enlarged AS (SELECT user_key, list_distinct(items || more) AS items FROM users JOIN bought USING (user_key))""",
    best_matches(),
    best_matches("enlarged", name="refreshed"),
    """
    SELECT user_key, b.item AS old_item, r.item AS new_item FROM best b JOIN refreshed r USING (user_key)
    WHERE b.item IS DISTINCT FROM r.item""",
)
