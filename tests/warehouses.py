"""Test warehouse builders. All rows are synthetic, and the invalid ones are intentional."""

import random
from datetime import datetime, timedelta
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from basketry.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
}
_ITEMS = [493, 122, 8, 121, 49, 0, -3, 9, 10, 2147483647, -2147483648, 77, 100, 1000]
_BUNDLES = [
    [493, 122, 8, 121],
    [0, -3, 9],
    [9, 10, 2147483647],
    [-2147483648, 77],
    [49],
]
EDGE_CASE_LINES = [
    *(
        None,
        "",
        " ",
        " \t ",
        "1  2",
        "1\t2",
        "1 \t2",
        "1,2",
        "1.0",
        "1e3",
        "x",
        "-",
        "+",
        "+-1",
        "1-2",
        "1 2 -",
    ),
    *("2147483648", "-2147483649", "9" * 40, "8 99999999999 x"),
    *("\u0661 2", "8\u00a09", "8 9\u2028", "8 9\u0085", "8\x7f"),
    *(
        "7 +7",
        "8 9 008 9",
        "0 -0",
        "\t 8 9 \x01",
        "\x009 10",
        "+8 009 -03",
        "0" * 30 + "8",
        "493 122 8 121 x 121",
    ),
]


def write_rows(path: Path | str, table: str, rows: list[tuple]) -> None:
    """Write one Parquet file with the schema of a warehouse table."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table].split(", "))
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_warehouse(folder: Path, **tables: list[tuple]) -> str:
    """Write every warehouse table, leaving unspecified tables empty."""
    for table in SCHEMAS:
        write_rows(table_path(str(folder), table), table, tables.get(table, []))
    return str(folder)


def write_awkward_warehouse(folder: Path, seed: int = 1) -> str:
    """Write a small warehouse with nulls, ties, duplicates, hot keys, extreme values and malformed lines."""
    rng = random.Random(seed)
    return write_warehouse(
        folder,
        basket_lines=make_basket_rows(rng),
        user_lines=[
            (7 * key - 90, line)
            for key, line in enumerate(
                EDGE_CASE_LINES + [_random_basket_line(rng) for _ in range(40)]
            )
        ],
        stored_itemsets=_make_itemset_rows(rng),
        stored_rules=_make_rule_rows(rng),
        result_lines=_make_result_rows(rng),
        purchase_log=make_scan_rows(rng),
        offer_log=make_offer_rows(rng),
        item_catalog=_make_catalog_rows(rng),
        basket_searches=[
            (key, _random_edge_case_items(rng, 3), _random_edge_case_items(rng, 6))
            for key in range(40)
        ],
        lineitem=[
            (rng.randrange(60), rng.choice([None, *range(12)])) for _ in range(400)
        ],
        orders=[(key, rng.choice([None, *range(20)])) for key in range(55)],
        part=list(
            enumerate(
                [
                    *(
                        f"Brand#{n}"
                        for n in (9, 10, 0, "09", 1, 2, "1\n", "", "1" * 10)
                    ),
                    "brand#3",
                    None,
                ]
            )
        ),
        events=[_make_event_row(rng) for _ in range(200)],
        documents=list(
            enumerate(
                [
                    None,
                    "",
                    "A B",
                    *("the café Of of_a\n" + _words(rng) for _ in range(12)),
                ]
            )
        ),
    )


def make_basket_rows(rng: random.Random) -> list[tuple]:
    """Generate basket lines around the period boundaries, a third of them duplicates of one basket."""
    item_ranges = [
        (200, 225),
        (200, 225),
        (200, 220),
        (201, 221),
        (204, 225),
        (200, 219),
    ]
    lines = [
        *EDGE_CASE_LINES,
        *(" ".join(map(str, range(*bounds))) for bounds in item_ranges),
        *["9 10 8"] * 120,
    ]
    lines += [_random_basket_line(rng) for _ in range(200)]
    rng.shuffle(lines)
    period_starts = [
        datetime(2025, 2, 17),
        datetime(2025, 2, 24),
        datetime(2025, 3, 24),
    ]
    timestamps = [
        start + timedelta(microseconds=offset)
        for start in period_starts
        for offset in (-1, 0)
    ]
    return [
        (
            3 * key - 50,
            rng.choice([None, 1, 1, 1, 2, 2, -7]),
            rng.choice([None, *timestamps]),
            rng.choice(timestamps),
            line,
        )
        for key, line in enumerate(lines)
    ]


def make_scan_rows(rng: random.Random) -> list[tuple]:
    """Generate point-of-sale scans with duplicates, returns, tied timestamps, and arrival delays above and below one day."""
    rows = []
    for event_id in rng.sample(range(-100, 900), 700):
        user = rng.choice([None, *[-90] * 7, *range(141, 240, 7)])
        item = rng.choice([None, 8, 8, 8, 9, 9, *_ITEMS])
        quantity = rng.choice([None, 0, -1, 1, 1, 1, 1, 2, 2**31 - 1])
        event_time = _random_event_time(rng)
        rows.append(
            (
                event_id,
                rng.randrange(120),
                user,
                item,
                quantity,
                event_time,
                event_time + _random_arrival_delay(rng),
            )
        )
    return rows + rng.sample(rows, 60)


def make_offer_rows(rng: random.Random) -> list[tuple]:
    """Generate offers with duplicates and nulls, sampling from the same event times as the scans."""
    rows = []
    for offer_id in range(200):
        user = rng.choice([None, -90, -90, 141, 148, 5])
        item = rng.choice([8, 9, 0, 5555])
        event_time = _random_event_time(rng)
        placement = rng.choice([None, "web", "app", "fax"]), rng.choice([None, 1, 6])
        rows.append(
            (
                offer_id,
                user,
                item,
                *placement,
                event_time,
                event_time + _random_arrival_delay(rng),
                rng.choice([None, True, False]),
            )
        )
    return rows + rng.sample(rows, 20)


def _random_basket_line(rng: random.Random) -> str:
    items = {
        item
        for bundle in rng.sample(_BUNDLES, rng.randint(1, 2))
        for item in bundle
        if rng.random() < 0.9
    }
    items = sorted(items | {rng.choice(_ITEMS)})
    return " ".join(map(str, rng.sample(items, len(items))))


def _random_edge_case_items(rng: random.Random, max_length: int) -> list | None:
    if rng.random() < 0.08:
        return None
    return rng.choices(
        [None, *_ITEMS, *_ITEMS[:6], 2**40], k=rng.randint(0, max_length)
    )


def _random_event_time(rng: random.Random) -> datetime:
    day = datetime(2025, 4, rng.choice([5, 6, 7, 13, 14, 20, 21, 27, 28]))
    return day + timedelta(
        minutes=30 * rng.randint(-1, 6), microseconds=rng.choice([0, 0, 1, -1])
    )


def _random_arrival_delay(rng: random.Random) -> timedelta:
    return timedelta(
        days=rng.choice([0, 0, 0, 1, 1, 9, -3]), microseconds=rng.choice([0, 0, 1])
    )


def _make_itemset_rows(rng: random.Random) -> list[tuple]:
    subsets = [
        list(subset)
        for size in range(1, 6)
        for subset in combinations(_ITEMS[2:9], size)
    ]
    rows = [
        (rng.sample(s, len(s)), rng.choice([4, 5, 5, 6]) << 33)
        for s in subsets
        if rng.random() < 0.8
    ]
    return (
        rows
        + rng.sample(rows, 10)
        + [
            (_random_edge_case_items(rng, 3), rng.choice([None, 0, -1, 1, 7]))
            for _ in range(40)
        ]
    )


def _make_rule_rows(rng: random.Random) -> list[tuple]:
    edge_case_confidences = [
        None,
        float("nan"),
        float("inf"),
        -0.1,
        1.1,
        0.0,
        5e-4,
        1e-3,
        1 / 3e7,
        6 / 7,
    ]
    rules = [
        (
            _random_edge_case_items(rng, 3),
            rng.choice([None, 2**40, *_ITEMS]),
            rng.choice(edge_case_confidences + [0.8, 0.9, 1.0] * 5),
        )
        for _ in range(150)
    ]
    return [
        (rule_id - 20, *rule)
        for rule_id, rule in enumerate(rules + rng.sample(rules, 20))
    ]


def _make_result_rows(rng: random.Random) -> list[tuple]:
    baseline_lines = [
        "1: 8",
        "2 1: 4",
        "1 2: 5",
        None,
        "",
        " -3 007: 0\t",
        "1: 8",
        "+1: 2",
        "9" * 19 + ": 1",
        "4 4: 4",
        "5:6",
    ]
    runs = {
        "baseline": baseline_lines,
        "same": baseline_lines,
        "": baseline_lines[::-1],
        "Baseline": [*baseline_lines[:3], "", *baseline_lines[4:]],
        "longer": [*baseline_lines, "2 1: 6", "7: 7", None],
        "unreadable": ["?"],
    }
    rows = []
    for run, lines in runs.items():
        files = sorted(rng.choices(["B", "a", "a10", "a9", "é"], k=len(lines)))
        rows += [
            (run, file, 7 * index, line)
            for index, (file, line) in enumerate(zip(files, lines))
        ]
    return rng.sample(rows, len(rows))


def _make_catalog_rows(rng: random.Random) -> list[tuple]:
    categories = [
        " Éclair",
        "éclair ",
        "tea",
        "TEA",
        "a|b",
        "\ttea",
        "z",
        "z",
        "",
        " ",
        None,
        "tea",
    ]
    return [
        (
            item,
            None,
            category,
            rng.choice([None, 0, 1, 250, 999]),
            rng.choice([None, False, True, True]),
        )
        for item, category in zip(_ITEMS, categories)
    ]


def _make_event_row(rng: random.Random) -> tuple:
    event_time = rng.choice(
        [
            None,
            datetime(2025, 1, 1, 23, 59),
            datetime(2025, 1, 2),
            datetime(2025, 1, 2, 13),
        ]
    )
    event_types = [None, "", "a", "A", "a,b", "it's \\ `x`", "\U0001f600", "\uff5e"]
    return event_time, rng.choice([None, 1, 2, 3, 4]), rng.choice(event_types)


def _words(rng: random.Random) -> str:
    return " ".join(rng.sample(["tea", "milk", "jam", "Bread", "x1y"], 2))
