"""The item reports in DuckDB SQL."""

from basketry.queries.sql_parts import BASKETS, LINKS, USERS, build_query

SIMILAR_ITEMS = build_query(
    BASKETS,
    LINKS,
    """
    SELECT item, neighbour,
        (row_number() OVER (PARTITION BY item ORDER BY together / either DESC, neighbour) - 1)::INTEGER AS position,
        together, together / either AS similarity
    FROM links QUALIFY position < 10""",
)

SUBSTITUTE_ITEMS = build_query(
    BASKETS,
    """
    holders AS (
        SELECT item, freq, n, list(basket_id) AS ids FROM entries JOIN frequent_items USING (item) GROUP BY ALL)""",
    """
    SELECT a.item AS item_a, b.item AS item_b, a.freq AS freq_a, b.freq AS freq_b,
        len(list_intersect(a.ids, b.ids)) AS together, together * a.n / (a.freq * b.freq) AS lift
    FROM holders a JOIN holders b ON a.item < b.item WHERE 5 * together * a.n <= 4 * a.freq * b.freq""",
)

ITEM_BASED_RECOMMENDATIONS = build_query(
    BASKETS,
    LINKS,
    USERS,
    """
    nearest AS (
        SELECT item, neighbour, 1000000 * together // either AS weight FROM links
        QUALIFY row_number() OVER (PARTITION BY item ORDER BY weight DESC, neighbour) <= 10),
    scores AS (
        SELECT user_key, neighbour AS item, sum(weight)::BIGINT AS score
        FROM holdings JOIN nearest USING (item) GROUP BY user_key, neighbour)""",
    """
    SELECT user_key, item,
        (row_number() OVER (PARTITION BY user_key ORDER BY score DESC, item) - 1)::INTEGER AS position, score
    FROM scores ANTI JOIN holdings USING (user_key, item) QUALIFY position < 5""",
)

ITEM_CLUSTERS = build_query(
    BASKETS,
    LINKS,
    """
    strong AS MATERIALIZED (FROM links WHERE 5 * together >= either),
    reach(item, reached) AS (
        SELECT item, item FROM strong
        UNION
        SELECT r.item, s.neighbour FROM reach r JOIN strong s ON s.item = r.reached)""",
    "SELECT item, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY item",
)

GREEDY_ITEM_COVERAGE = build_query(
    BASKETS,
    """
    choices(chosen, gained, covered) AS (
        SELECT []::BIGINT[], 0::BIGINT, 0::BIGINT
        UNION ALL (
            SELECT list_append(chosen, item), count(*), covered + count(*)
            FROM (
                SELECT chosen, covered, unnest(items) AS item
                FROM choices JOIN baskets ON NOT list_has_any(items, chosen))
            WHERE len(chosen) < 20 GROUP BY chosen, covered, item ORDER BY count(*) DESC, item LIMIT 1))""",
    """
    SELECT (len(chosen) - 1)::INTEGER AS position, chosen[-1] AS item, gained, covered,
        covered / (SELECT count(*) FROM baskets) AS share
    FROM choices WHERE len(chosen) > 0""",
)
