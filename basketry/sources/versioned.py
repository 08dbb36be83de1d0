"""Versioned Parquet tables for incremental updates.

A table is a directory of numbered commits. Commits are atomic: each is published by a single rename, so an
interrupted job leaves no partial commit. They are also idempotent: committing a version again is a no-op, so a
delivery or micro-batch can be replayed safely. Each table supports a single writer.

To keep reads fast, every 100 commits are compacted into one *folded* commit. This rewrites each row once and leaves
earlier folded commits untouched. Commits are never modified or deleted; `VersionedTable.superseded` lists those that
a retention job may drop.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from basketry.plans.ordering import top_k_per_group
from basketry.sources.files import Location

_SCHEMA_FILE = "_schema.json"
_PREFIX = "commit="
# A folded commit replaces the plain commits since the last folded or whole commit.
# A whole commit is a full snapshot that replaces all earlier commits.
_PLAIN, _FOLDED, _WHOLE = "", "-folded", "-whole"
_VERSION_DIGITS = 10
_COMMITS_WORTH_COMPACTING = 100


class VersionedTable:
    """A table whose commits either append rows or, if marked ``whole``, contain a full snapshot."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._partition_by = list(partition_by)

    def last_version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there are no commits."""
        return max(map(_parse_commit_version, self._live_commits()), default=None)

    def next_version(self) -> int:
        """Return the version number for the next commit."""
        latest = self.last_version()
        return 0 if latest is None else latest + 1

    def commit(self, df: DataFrame, version: int, whole: bool = False) -> None:
        """Write a commit unless it already exists."""
        kind = _WHOLE if whole else _PLAIN
        if (self._root / _format_commit_name(version, kind)).exists():
            return
        if version < (self.last_version() or 0):
            raise ValueError(f"{self._root.path} is already past version {version}")
        plain_commits = [
            name for name in self._live_commits() if _parse_commit_kind(name) == _PLAIN
        ]
        if not whole and len(plain_commits) >= _COMMITS_WORTH_COMPACTING:
            self._fold(plain_commits)
        self._write(df, version, kind)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        return self._rows(self._live_commits(before)).drop("version")

    def added_in(self, version: int) -> DataFrame:
        """Return the rows appended in the given version."""
        return self._rows([_format_commit_name(version, _PLAIN)]).drop("version")

    def compact(self) -> None:
        """Rewrite the entire table as a single snapshot commit."""
        self.commit(
            self._resolve(self._rows(self._live_commits())),
            self.last_version(),
            whole=True,
        )

    def superseded(self) -> list[str]:
        """Return the commit directories not needed to read the current table or replay its latest version."""
        latest = self.last_version() or 0
        required = {
            *self._live_commits(),
            *self._live_commits(before=latest),
            _format_commit_name(latest, _PLAIN),
        }
        return [
            f"{self._root.path}/{name}"
            for name in self._commits()
            if name not in required
        ]

    def _fold(self, plain_commits: list[str]) -> None:
        self._write(
            self._resolve(self._rows(plain_commits)),
            _parse_commit_version(plain_commits[-1]),
            _FOLDED,
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        df = df.withColumn("version", lit(version).cast("bigint"))
        if self._partition_by:
            df = df.hint("rebalance", *self._partition_by)

        def write_commit(path: str) -> None:
            df.write.parquet(path, partitionBy=self._partition_by)
            Location(self._spark, f"{path}/{_SCHEMA_FILE}").write_json(
                df.schema.jsonValue()
            )

        (self._root / _format_commit_name(version, kind)).publish(write_commit)

    def _resolve(self, df: DataFrame) -> DataFrame:
        return df.drop("version")

    def _rows(self, commits: list[str]) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"Nothing is committed to {self._root.path}")
        schema = StructType.fromJson(
            (self._root / f"{commits[-1]}/{_SCHEMA_FILE}").read_json()
        )
        reader = self._spark.read.schema(schema).option("basePath", self._root.path)
        return reader.parquet(
            *(f"{self._root.path}/{name}" for name in commits)
        ).select(schema.names)

    def _commits(self) -> list[str]:
        return [name for name in self._root.names() if name.startswith(_PREFIX)]

    def _live_commits(self, before: int | None = None) -> list[str]:
        compacted, plain_commits = [], []
        for name in self._commits():
            if before is not None and _parse_commit_version(name) >= before:
                break
            if _parse_commit_kind(name) == _PLAIN:
                plain_commits.append(name)
            else:
                compacted = (
                    [*compacted, name]
                    if _parse_commit_kind(name) == _FOLDED
                    else [name]
                )
                plain_commits = []
        return compacted + plain_commits


class KeyedTable(VersionedTable):
    """A merge-on-read table: upserts write only the incoming rows, and reads return the latest row per key.

    Recency is determined by the ``sequence`` columns, with nulls treated as oldest, and then by version. Filters on
    key columns are pushed down to the file scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        sequence: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, partition_by)
        self._keys = list(keys)
        self._sequence = list(sequence)

    def upsert(
        self, df: DataFrame, version: int, replacing: DataFrame | None = None
    ) -> None:
        """Insert or replace rows. A row with ``deleted`` set to true is a tombstone that deletes its key.

        Keys in ``replacing`` are deleted in the same commit, unless ``df`` reinserts them.
        """
        if "deleted" not in df.columns:
            df = df.withColumn("deleted", lit(False))
        if replacing is not None:
            tombstones = replacing.select(*self._keys, lit(True).alias("deleted"))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        self.commit(df, version)

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest row per key, excluding deleted keys.

        If given, ``among`` contains a subset of the key columns and restricts processing to the matching keys.
        """
        df = self._rows(self._live_commits(before))
        if among is not None:
            df = df.join(among, among.columns, "left_semi").select(df.columns)
        return self._resolve(df).filter(~col("deleted")).drop("deleted")

    def _fold(self, plain_commits: list[str]) -> None:
        """Compact the given commits, or the entire table if it has doubled in size since its last full rewrite.

        Full compaction is needed because superseded rows accumulate in folded commits.
        """
        base_size, *delta_sizes = (
            (self._root / name).size() for name in self._live_commits()
        )
        if sum(delta_sizes) >= base_size:
            self.compact()
        else:
            super()._fold(plain_commits)

    def _resolve(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key. Tombstones are kept so that they override older, late-arriving changes."""
        order_by = [*map(desc, [*self._sequence, "version"]), "deleted"]
        return top_k_per_group(df, self._keys, order_by, 1, "_rank").drop(
            "_rank", "version"
        )


def _format_commit_name(version: int, kind: str) -> str:
    return f"{_PREFIX}{version:0{_VERSION_DIGITS}d}{kind}"


def _parse_commit_version(commit: str) -> int:
    return int(commit.removeprefix(_PREFIX)[:_VERSION_DIGITS])


def _parse_commit_kind(commit: str) -> str:
    return commit.removeprefix(_PREFIX)[_VERSION_DIGITS:]
