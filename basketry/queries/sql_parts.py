"""Shared common table expressions (CTEs) for building the DuckDB report queries.

They implement the definitions as directly as possible, are not optimized for scale, and share no code with the
operators.
"""

_TRIMMED_LINE = (
    r"regexp_replace(coalesce(line, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
)


def build_query(*parts: str) -> str:
    """Build a ``WITH RECURSIVE`` statement from CTEs followed by the final query."""
    return f"WITH RECURSIVE {','.join(parts[:-1])} {parts[-1]}"


def parsed_lines_cte(table: str) -> str:
    """Build the ``parsed_<table>`` CTE: each line with its ``tokens`` and its ``items`` (null if malformed)."""
    return f"""
    parsed_{table} AS (
        SELECT *,
            {_TRIMMED_LINE} AS body,
            string_split(body, ' ') AS tokens,
            list_transform(tokens, lambda token: try_cast(token AS INTEGER)) AS numbers,
            CASE WHEN regexp_full_match(body, '[+-]?[0-9]+( [+-]?[0-9]+)*') AND list_count(numbers) = len(numbers)
                THEN numbers::BIGINT[] END AS items
        FROM {table})"""


def itemsets(
    source: str = "baskets",
    support: float = 0.092,
    floor: int = 1,
    group: str = "0",
    max_size: int | None = None,
) -> str:
    """Build the CTEs for ``itemsets(grp, items, freq, n)``: the frequent itemsets of each group of ``n`` baskets."""
    return f"""
    numbered AS MATERIALIZED (
        SELECT {group} AS grp, row_number() OVER () AS id, items, count(*) OVER (PARTITION BY {group}) AS n
        FROM {source} WHERE ({group}) IS NOT NULL),
    frequent_entries AS MATERIALIZED (
        SELECT *, greatest({floor}, ceil({support}::DOUBLE * n)) AS needed
        FROM (SELECT grp, id, n, unnest(items) AS item FROM numbered)
        QUALIFY count(*) OVER (PARTITION BY grp, item) >= needed),
    grown(grp, id, n, items) AS (
        SELECT grp, id, n, [item] FROM frequent_entries
        UNION ALL
        SELECT g.grp, g.id, g.n, list_append(g.items, e.item)
        FROM grown g JOIN frequent_entries e ON e.id = g.id AND e.item > g.items[-1]
        WHERE {f"len(g.items) < {max_size}" if max_size else "true"}
        QUALIFY count(*) OVER (PARTITION BY g.grp, g.items, e.item) >= e.needed),
    itemsets AS MATERIALIZED (SELECT grp, items, count(*) AS freq, n FROM grown GROUP BY ALL)"""


def derived_rules_cte(min_confidence: float = 0.8, name: str = "rules") -> str:
    """Build the CTEs that derive association rules meeting ``min_confidence`` from ``itemsets``."""
    return f"""
    candidates AS (
        SELECT list_filter(items, lambda item: item <> consequent) AS antecedent, consequent, freq
        FROM (SELECT items, freq, unnest(items) AS consequent FROM itemsets WHERE len(items) > 1)),
    {name} AS MATERIALIZED (
        SELECT c.*, s.freq AS antecedent_freq, c.freq::DOUBLE / s.freq AS confidence, 0 AS rule_id
        FROM candidates c JOIN itemsets s ON s.items = c.antecedent
        WHERE c.freq::DOUBLE / s.freq >= {min_confidence}::DOUBLE)"""


def antecedent_join(users_table: str, rules: str = "rules") -> str:
    """Build a join of users ``u`` to the rules ``r`` whose antecedent is a subset of the user's items."""
    return f"""(SELECT *, unnest(items) AS own_item FROM {users_table}) u
        JOIN {rules} r ON own_item = r.antecedent[-1] AND list_has_all(u.items, r.antecedent)"""


def best_matches(
    users_table: str = "users", rules: str = "rules", name: str = "best"
) -> str:
    """Build the CTEs ``<name>_matches`` (all matching rules per user) and ``<name>`` (the top match, or nulls)."""
    return f"""
    {name}_matches AS MATERIALIZED (
        SELECT u.user_key, r.* FROM {antecedent_join(users_table, rules)} WHERE NOT list_contains(u.items, r.consequent)),
    {name} AS (
        SELECT user_key, consequent AS item, confidence, rule_id, antecedent
        FROM {users_table} LEFT JOIN {name}_matches USING (user_key)
        QUALIFY row_number() OVER (
            PARTITION BY user_key ORDER BY confidence DESC, consequent::VARCHAR, antecedent, rule_id) = 1)"""


BASKETS = f"""{parsed_lines_cte("basket_lines")},
    baskets AS MATERIALIZED (
        SELECT basket_id, store_id, sold_at, received_at, items FROM parsed_basket_lines
        WHERE len(list_distinct(items)) = len(items)),
    entries AS (SELECT basket_id, unnest(items) AS item FROM baskets),
    item_counts AS (SELECT item, count(*) AS freq, (SELECT count(*) FROM baskets) AS n FROM entries GROUP BY item),
    frequent_items AS (FROM item_counts WHERE freq >= ceil(0.092::DOUBLE * n))"""

USERS = f"""{parsed_lines_cte("user_lines")},
    users AS MATERIALIZED (
        SELECT user_key, items IS NOT NULL AS well_formed, coalesce(list_sort(list_distinct(items)), []) AS items
        FROM parsed_user_lines),
    holdings AS (SELECT user_key, unnest(items) AS item FROM users)"""

STORED_RULES = """
    rules AS MATERIALIZED (
        SELECT rule_id, list_sort(list_distinct(antecedent)) AS antecedent, consequent, confidence FROM stored_rules s
        WHERE len(s.antecedent) > 0 AND list_count(s.antecedent) = len(s.antecedent)
            AND NOT list_contains(s.antecedent, consequent) AND confidence BETWEEN 0 AND 1 AND NOT isnan(confidence))"""

STORED_ITEMSETS = """
    usable AS (FROM stored_itemsets WHERE len(itemset) > 0 AND list_count(itemset) = len(itemset) AND freq >= 1),
    itemsets AS (SELECT list_sort(list_distinct(itemset)) AS items, max(freq) AS freq FROM usable GROUP BY 1)"""

PURCHASES = """
    purchases AS (
        SELECT DISTINCT * EXCLUDE (item_id), item_id AS item FROM purchase_log
        WHERE item_id IS NOT NULL AND quantity > 0),
    user_purchases AS (FROM purchases WHERE user_key IS NOT NULL)"""

CATEGORIES = """
    categories AS (
        SELECT item_id AS item, lower(trim(category, ' ')) AS category FROM item_catalog c
        WHERE trim(c.category, ' ') <> '')"""

LINKS = """
    linkable AS (
        SELECT *, greatest(5, ceil(0.002::DOUBLE * n)) AS needed FROM entries JOIN item_counts USING (item)
        WHERE freq >= needed),
    links AS MATERIALIZED (
        SELECT a.item, b.item AS neighbour, count(*) AS together, a.freq + b.freq - count(*) AS either
        FROM linkable a JOIN linkable b ON a.basket_id = b.basket_id AND a.item <> b.item
        GROUP BY a.item, b.item, a.freq, b.freq, a.needed HAVING count(*) >= a.needed)"""

PARSEABLE_RESULTS = f"""
    readable AS (
        SELECT run_name, {_TRIMMED_LINE} AS body FROM result_lines
        WHERE regexp_full_match(body, '-?[0-9]{{1,18}}( -?[0-9]{{1,18}})*: [0-9]{{1,18}}'))"""
