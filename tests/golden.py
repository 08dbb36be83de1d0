"""Golden dataset for support 0.3 and confidence 0.8. Four itemsets and three rules fall exactly on a threshold."""

from pathlib import Path

BASKET_LINES = [
    "1 2 9 10",
    "1 2 9 10",
    "1 2 9 10",
    "2 9 10",
    "1 2",
    "1 9",
    "1 10",
    "1 10",
    "1 10",
    "9 77",
]
USER_LINES = ["1 2", "2", "2 9", "77", "1 2 9 10", "10 9 9", "10"]
BASKETS = [list(map(int, line.split())) for line in BASKET_LINES]

ITEMSET_LINES = [
    *(
        "10 1: 6",
        "10: 7",
        "1: 8",
        "2 10 1: 3",
        "2 10: 4",
        "2 1: 4",
        "2 9 10 1: 3",
        "2 9 10: 4",
    ),
    *("2 9 1: 3", "2 9: 4", "2: 5", "9 10 1: 3", "9 10: 4", "9 1: 4", "9: 6"),
]
RULE_LINES = [
    "{1,2,9} => {10}: 1.0",
    "{2,9} => {10}: 1.0",
    "{1,9,10} => {2}: 1.0",
    "{9,10} => {2}: 1.0",
    "{1,2,10} => {9}: 1.0",
    "{2,10} => {9}: 1.0",
    "{10} => {1}: 0.8571428571428571",
    "{2} => {1}: 0.8",
    "{2} => {10}: 0.8",
    "{2} => {9}: 0.8",
]
# For the first user, the rules for 9 and 10 tie, and "10" sorts first lexicographically.
RECOMMENDATION_LINES = ["10", "1", "10", "0", "0", "2", "1"]


def write_text(path: Path, lines: list[str]) -> str:
    """Write the lines to a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def read_text(folder: Path | str) -> list[str]:
    """Read all lines from a folder's part files, in filename order."""
    return [
        line
        for part in sorted(Path(folder).glob("part-*"))
        for line in part.read_text().splitlines()
    ]
