"""The basket reports in DuckDB SQL."""

from basketry.queries.sql_parts import BASKETS, PURCHASES, parsed_lines_cte, build_query

_NEAR_PAIRS = """
    long_entries AS (SELECT basket_id, len(items) AS size, unnest(items) AS item FROM baskets WHERE len(items) >= 20),
    near_pairs AS MATERIALIZED (
        SELECT a.basket_id AS basket_a, b.basket_id AS basket_b, count(*) / (a.size + b.size - count(*)) AS similarity
        FROM long_entries a JOIN long_entries b
            ON a.item = b.item AND a.basket_id < b.basket_id
            AND 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
        GROUP BY a.basket_id, b.basket_id, a.size, b.size HAVING similarity >= 0.8::DOUBLE)"""

VALIDATE_BASKETS = build_query(
    parsed_lines_cte("basket_lines"),
    """
    places AS (
        SELECT basket_id, body, unnest(tokens) AS token, unnest(numbers) AS number, unnest(range(len(tokens))) AS place
        FROM parsed_basket_lines),
    faults AS (
        SELECT basket_id, place, CASE
            WHEN body = '' THEN 1
            WHEN NOT regexp_full_match(token, '[+-]?[0-9]+') THEN 2
            WHEN number IS NULL THEN 3
            WHEN place > min(place) OVER (PARTITION BY basket_id, number) THEN 4 END AS fault
        FROM places)""",
    """
    SELECT basket_id, ['blank', 'bad_token', 'overflow', 'repeated_item'][fault] AS reason,
        CASE WHEN fault > 1 THEN place::INTEGER END AS token_index
    FROM faults WHERE fault IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY basket_id ORDER BY fault, place) = 1""",
)

PROFILE_BASKETS = build_query(
    parsed_lines_cte("basket_lines"),
    parsed_lines_cte("user_lines"),
    " UNION ALL ".join(
        f"""
        SELECT '{source}' AS source, count(*) AS n_lines, count(*) - count(items) AS malformed,
            (SELECT count(DISTINCT item) FROM (SELECT unnest(items) AS item FROM parsed_{table})) AS distinct_items,
            min(list_unique(items))::INTEGER AS min_length, max(list_unique(items))::INTEGER AS max_length,
            avg(list_unique(items)) AS mean_length
        FROM parsed_{table}"""
        for source, table in (("baskets", "basket_lines"), ("users", "user_lines"))
    ),
)

LENGTH_HISTOGRAM = build_query(
    parsed_lines_cte("user_lines"),
    """
    buckets(bucket, lower_bound, upper_bound) AS (
        VALUES (0, 0, 10), (1, 10, 100), (2, 100, 500), (3, 500, 800),
            (4, 800, 1000), (5, 1000, 1195), (6, 1195, NULL))""",
    """
    SELECT bucket, upper_bound, count(tokens) AS n_lines, (SELECT count(*) FROM user_lines) AS total
    FROM buckets LEFT JOIN parsed_user_lines
        ON len(tokens) > lower_bound AND len(tokens) <= coalesce(upper_bound, len(tokens))
    GROUP BY bucket, upper_bound""",
)

SEARCH_BASKETS = build_query(
    parsed_lines_cte("basket_lines"),
    """
    SELECT basket_id, count(*) OVER () AS total FROM parsed_basket_lines
    WHERE list_has_all(tokens, ['493', '122', '8', '121']) AND NOT list_contains(tokens, '49')""",
)

BATCH_BASKET_SEARCH = build_query(
    BASKETS,
    """
    SELECT search_id, count(basket_id) AS baskets,
        count(basket_id) / nullif((SELECT count(*) FROM baskets), 0) AS support
    FROM basket_searches LEFT JOIN baskets
        ON list_has_all(items, list_distinct(coalesce(all_of, []))) AND NOT list_has_any(items, coalesce(none_of, []))
    GROUP BY search_id""",
)

FREQUENT_ITEMS = build_query(BASKETS, "SELECT item, freq FROM frequent_items")

RANK_ITEMS = build_query(
    BASKETS,
    "SELECT item, freq, row_number() OVER (ORDER BY freq DESC, item) - 1 AS item_rank FROM frequent_items",
)

PRUNE_BASKETS = build_query(
    BASKETS,
    """
    SELECT basket_id, coalesce(string_agg(item, ' ' ORDER BY freq DESC, item) FILTER (freq IS NOT NULL), '') AS items,
        count(freq)::INTEGER AS kept, (count(*) - count(freq))::INTEGER AS dropped
    FROM entries LEFT JOIN frequent_items USING (item) GROUP BY basket_id""",
)

DISTINCT_BASKETS = build_query(
    BASKETS,
    """
    SELECT array_to_string(list_sort(items), ' ') AS items, len(items)::INTEGER AS n_items, count(*) AS weight
    FROM baskets GROUP BY 1, 2""",
)

BASKETS_FROM_PURCHASES = build_query(
    PURCHASES,
    """
    SELECT receipt_id, min(event_at)::DATE AS sold_on, array_to_string(list_sort(list(DISTINCT item)), ' ') AS line,
        count(DISTINCT item)::INTEGER AS n_items
    FROM purchases GROUP BY receipt_id""",
)

NEAR_DUPLICATE_BASKETS = build_query(BASKETS, _NEAR_PAIRS, "FROM near_pairs")

DUPLICATE_BASKET_GROUPS = build_query(
    BASKETS,
    _NEAR_PAIRS,
    """
    steps AS (SELECT basket_a, basket_b FROM near_pairs UNION SELECT basket_b, basket_a FROM near_pairs),
    reach(basket_id, reached) AS (
        SELECT basket_a, basket_a FROM steps
        UNION
        SELECT basket_id, basket_b FROM reach JOIN steps ON basket_a = reached)""",
    "SELECT basket_id, min(reached) AS original FROM reach GROUP BY basket_id",
)
