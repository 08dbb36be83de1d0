"""The mining reports in DuckDB SQL."""

from basketry.queries.sql_parts import BASKETS, PURCHASES, itemsets, build_query

_SELECT_ITEMSETS = "SELECT array_to_string(items, ' ') AS items, len(items)::INTEGER AS n_items, freq FROM itemsets s"
_SUPERSETS = "FROM itemsets t WHERE len(t.items) > len(s.items) AND list_has_all(t.items, s.items)"

FREQUENT_ITEMSETS = build_query(BASKETS, itemsets(), _SELECT_ITEMSETS)

CLOSED_ITEMSETS = build_query(
    BASKETS,
    itemsets(),
    f"{_SELECT_ITEMSETS} WHERE NOT EXISTS ({_SUPERSETS} AND t.freq = s.freq)",
)

MAXIMAL_ITEMSETS = build_query(
    BASKETS, itemsets(), f"{_SELECT_ITEMSETS} WHERE NOT EXISTS ({_SUPERSETS})"
)

LOW_SUPPORT_ITEMSETS = build_query(
    BASKETS, itemsets(support=0.01, floor=5, max_size=3), _SELECT_ITEMSETS
)

# Pruning is safe: a top-k itemset is at least as frequent as the 1,000th-ranked pair in any subset of pairs,
# and the itemset and its prefixes each rank in the top k for their size.
TOP_K_ITEMSETS = build_query(
    BASKETS,
    """
    common AS (FROM entries WHERE item IN (SELECT item FROM item_counts ORDER BY freq DESC, item LIMIT 100)),
    cutoff AS MATERIALIZED (
        SELECT coalesce(max(freq), 1) AS needed FROM (
            SELECT count(*) AS freq FROM common a JOIN common b ON a.basket_id = b.basket_id AND a.item < b.item
            GROUP BY a.item, b.item ORDER BY freq DESC LIMIT 1 OFFSET 999)),
    eligible AS MATERIALIZED (FROM entries JOIN item_counts USING (item) JOIN cutoff ON freq >= needed),
    grown(basket_id, items) AS (
        SELECT basket_id, [item] FROM eligible
        UNION ALL
        SELECT basket_id, longer FROM (
            SELECT g.basket_id, list_append(g.items, e.item) AS longer,
                count(*) OVER (PARTITION BY g.items, e.item) AS held
            FROM grown g JOIN eligible e ON e.basket_id = g.basket_id AND e.item > g.items[-1] QUALIFY held >= needed)
        QUALIFY dense_rank() OVER (ORDER BY held DESC, longer) <= 1000)""",
    """
    SELECT (row_number() OVER (ORDER BY count(*) DESC, len(g.items), g.items) - 1)::INTEGER AS position,
        array_to_string(g.items, ' ') AS items, len(g.items)::INTEGER AS n_items, count(*) AS freq
    FROM grown g WHERE len(g.items) > 1 GROUP BY g.items QUALIFY position < 1000""",
)

ITEMSETS_WITH_ITEM = build_query(
    BASKETS,
    "around AS (SELECT CASE WHEN list_contains(items, 493) THEN items ELSE [] END AS items FROM baskets)",
    itemsets("around", support=0.04, floor=20),
    f"""
    SELECT *, freq / (SELECT freq FROM item_counts WHERE item = 493) AS share
    FROM ({_SELECT_ITEMSETS} WHERE list_contains(s.items, 493))""",
)

ITEMSETS_PER_STORE = build_query(
    BASKETS,
    itemsets(floor=20, group="store_id"),
    "SELECT grp AS store_id, array_to_string(items, ' ') AS items, freq, freq / n AS support FROM itemsets",
)

ITEMSET_DRIFT = build_query(
    BASKETS,
    "periods AS (SELECT items, sold_at >= TIMESTAMP '2025-02-17' AS late FROM baskets WHERE sold_at IS NOT NULL)",
    itemsets("periods", group="late"),
    """
    sets AS (
        SELECT items, CASE WHEN bool_and(grp) THEN 'emerged' WHEN bool_or(grp) THEN 'stable' ELSE 'faded' END AS status
        FROM itemsets GROUP BY items),
    counts AS (
        SELECT array_to_string(s.items, ' ') AS items, count(*) FILTER (NOT late) AS early_freq,
            count(*) FILTER (late) AS late_freq, status
        FROM sets s JOIN periods p ON list_has_all(p.items, s.items) GROUP BY s.items, status)""",
    """
    SELECT *, (late_freq / nullif((SELECT count(*) FROM periods WHERE late), 0))
        / (nullif(early_freq, 0) / (SELECT count(*) FROM periods WHERE NOT late)) AS growth
    FROM counts""",
)

HIGH_VALUE_ITEMSETS = build_query(
    PURCHASES,
    """
    worth AS MATERIALIZED (
        SELECT receipt_id, item, sum(quantity * price_cents) AS cents
        FROM purchases JOIN item_catalog ON item_id = item WHERE price_cents > 0 GROUP BY ALL),
    grown(receipt_id, items, cents) AS (
        SELECT receipt_id, [item], cents FROM worth
        UNION ALL
        SELECT g.receipt_id, list_append(g.items, w.item), g.cents + w.cents
        FROM grown g JOIN worth w ON w.receipt_id = g.receipt_id AND w.item > g.items[-1] WHERE len(g.items) < 3)""",
    """
    SELECT array_to_string(g.items, ' ') AS items, count(*) AS receipts, sum(cents)::BIGINT AS value_cents
    FROM grown g GROUP BY g.items HAVING 500 * sum(cents) >= (SELECT sum(cents) FROM worth)""",
)

SEQUENTIAL_PATTERNS = build_query(
    PURCHASES,
    """
    days AS MATERIALIZED (
        SELECT DISTINCT user_key, item, event_at::DATE AS bought_on,
            (SELECT greatest(10, ceil(0.02::DOUBLE * count(DISTINCT user_key))) FROM user_purchases) AS needed
        FROM user_purchases),
    followed(pattern, user_key, ended_on) AS (
        SELECT []::BIGINT[], user_key, min(bought_on) - 1 FROM days GROUP BY user_key
        UNION ALL
        SELECT longer, user_key, bought_on FROM (
            SELECT list_append(pattern, item) AS longer, d.user_key, needed, min(bought_on) AS bought_on
            FROM followed f JOIN days d ON d.user_key = f.user_key AND bought_on > ended_on
            WHERE len(pattern) < 4 GROUP BY 1, 2, 3)
        QUALIFY count(*) OVER (PARTITION BY longer) >= needed)""",
    """
    SELECT array_to_string(f.pattern, ' ') AS pattern, len(f.pattern)::INTEGER AS n_items, count(*) AS users
    FROM followed f WHERE len(f.pattern) > 1 GROUP BY f.pattern""",
)

WORD_ITEMSETS = build_query(
    "words AS (SELECT list_distinct(regexp_extract_all(text, '[a-z]+')) AS items FROM documents WHERE len(items) > 0)",
    itemsets("words", support=0.45),
    _SELECT_ITEMSETS,
)
