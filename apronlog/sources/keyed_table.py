"""Merge-on-read upserts and deletes on plain Parquet.

Each commit writes a new folder containing only the changed rows, and readers select the latest row per
key. Nothing is rewritten in place, so the table is always readable and an interrupted commit is never
visible. Concurrent writers are not supported.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from apronlog.operators.skew import make_joiner
from apronlog.operators.tables import latest_rows
from apronlog.sources.folders import Folder, FolderTracker
from apronlog.sources.logs import append_segment, read_log, read_segments, stream_log

DEFINITION_FILE = "_table.json"

# Maximum number of parts that a reader has to merge.
MAX_PARTS = 8


class _Part(NamedTuple):
    """A folder with one row per key changed by commits ``first`` through ``last``."""

    first: int
    last: int
    label: str

    @classmethod
    def from_name(cls, name: str) -> "_Part":
        _, first, last, label = name.split("-", 3)
        return cls(int(first), int(last), label)

    @property
    def name(self) -> str:
        kind = "commit" if self.first == self.last else "combined"
        return f"{kind}-{self.first:010d}-{self.last:010d}-{self.label}"


def _commit(parts: Sequence[_Part], label: str) -> _Part | None:
    return next(
        (part for part in parts if part.label == label and part.first == part.last),
        None,
    )


def _select_covering_parts(parts: Sequence[_Part]) -> list[_Part]:
    """Return the minimal set of parts that covers all commits, oldest first."""
    selected: list[_Part] = []
    for part in sorted(parts, key=lambda part: (part.first, -part.last)):
        if not selected or part.first > selected[-1].last:
            selected.append(part)
    return selected


class KeyedTable:
    """A Parquet-backed table with one row per key. Keys must not be null."""

    def __init__(self, spark: SparkSession, path: str):
        """Open an existing table."""
        self._spark = spark
        self._folder = Folder(spark, path)
        self._made = FolderTracker(spark)
        definition = json.loads(self._folder.read_text(DEFINITION_FILE))
        self.keys: list[str] = definition["keys"]
        self.schema = StructType.fromJson(definition["schema"])
        self._stored_schema = StructType(
            [
                *self.schema,
                StructField("_removed", BooleanType()),
                StructField("_commit", LongType()),
            ]
        )

    @classmethod
    def ensure(
        cls, spark: SparkSession, path: str, keys: Sequence[str], schema: StructType
    ) -> "KeyedTable":
        """Open the table, creating an empty one if it does not exist."""
        if not cls.exists(spark, path):
            definition = {"keys": list(keys), "schema": schema.toNullable().jsonValue()}
            Folder(spark, path).write_text(DEFINITION_FILE, json.dumps(definition))
        table = cls(spark, path)
        if (table.keys, table.schema.simpleString()) != (
            list(keys),
            schema.simpleString(),
        ):
            raise ValueError(
                f"{path} holds another table: {table.schema.simpleString()} by {table.keys}"
            )
        return table

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a keyed table exists at ``path``."""
        return (Folder(spark, path) / DEFINITION_FILE).exists()

    def read(self, before: str | None = None) -> DataFrame:
        """Read all rows as of the latest commit.

        If ``before`` is given, read the snapshot preceding the commit with that label, whether or
        not that commit exists yet. A retried batch therefore sees the same data as its first attempt.
        """
        parts = self._parts(before)
        base_df = self._scan(parts[:1])
        changes_df = self._scan(parts[1:])
        merged_df = base_df.join(changes_df, self.keys, "left_anti").unionByName(
            self._newest(changes_df, parts[1:])
        )
        return merged_df.filter("NOT _removed").select(*self.schema.names)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in ``keys_df``."""
        parts = self._parts()
        matched_df = make_joiner(
            keys_df.select(*self.keys).distinct(), self.keys, self.keys, "left_semi"
        )(self._scan(parts))
        return (
            self._newest(matched_df, parts)
            .filter("NOT _removed")
            .select(*self.schema.names)
        )

    def stream_changes(self) -> DataFrame:
        """Stream the change feed: the rows of every commit, with the ``commit`` number and a ``deleted`` flag."""
        changes_df = stream_log(
            self._spark, f"{self._folder.path}/commit-*", self._stored_schema
        )
        return changes_df.withColumnsRenamed(
            {"_commit": "commit", "_removed": "deleted"}
        )

    def upsert(
        self, updates_df: DataFrame, label: str, remove: Column | None = None
    ) -> DataFrame:
        """Upsert ``updates_df`` (one row per key), deleting the keys of rows that match ``remove``.

        Idempotent per ``label``: the commit is skipped if that label already exists. Returns the rows
        that the commit inserted or updated, read back from storage.
        """
        all_parts = self._all_parts()
        part = _commit(all_parts, label)
        active_parts = _select_covering_parts(all_parts)
        if part is None:
            self._made.outgrow(
                f"{self._folder.path}/{old_part.name}"
                for old_part in all_parts
                if old_part not in active_parts
            )
            if len(active_parts) >= MAX_PARTS:
                self._combine_newest(active_parts)
            commit_number = active_parts[-1].last + 1 if active_parts else 0
            part = _Part(commit_number, commit_number, label)
        metadata_columns = {
            "_removed": lit(False) if remove is None else remove,
            "_commit": lit(part.last).cast("long"),
        }
        changes_df = (
            updates_df.withColumns(metadata_columns)
            .select(*self._stored_schema.names)
            .sortWithinPartitions(*self.keys)
        )
        return (
            append_segment(changes_df, self._folder.path, part.name, self._made)
            .filter("NOT _removed")
            .drop(*metadata_columns)
        )

    def has_commit(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return _commit(self._all_parts(), label) is not None

    def last_label(self) -> str | None:
        """Return the label of the latest commit, or None if there are no commits."""
        parts = self._parts()
        return parts[-1].label if parts else None

    def publish_as(self, name: str) -> None:
        """Publish the current snapshot as the catalog view ``name``. Key filters are pushed down to every scan."""
        if parts := self._parts():
            keys_sql, columns_sql = (
                ", ".join(f"`{column}`" for column in names)
                for names in (self.keys, self.schema.names)
            )
            subquery = " UNION ALL ".join(
                f"SELECT * FROM parquet.`{self._folder.path}/{part.name}`"
                for part in parts
            )
            if len(parts) > 1:
                value_columns = [
                    column
                    for column in (*self.schema.names, "_removed")
                    if column not in self.keys
                ]
                latest_values_sql = ", ".join(
                    f"max_by(`{column}`, _commit) AS `{column}`"
                    for column in value_columns
                )
                subquery = f"SELECT {keys_sql}, {latest_values_sql} FROM ({subquery}) GROUP BY {keys_sql}"
            query = f"SELECT {columns_sql} FROM ({subquery}) WHERE NOT _removed"
        else:
            nulls_sql = ", ".join(
                f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self.schema
            )
            query = f"SELECT {nulls_sql} LIMIT 0"
        self._spark.sql(
            f"CREATE OR REPLACE VIEW IDENTIFIER(:name) AS {query}", args={"name": name}
        )

    def superseded(self) -> list[str]:
        """List the folders that new readers no longer use, which a retention job may delete."""
        active_parts = self._parts()
        return [
            f"{self._folder.path}/{part.name}"
            for part in self._all_parts()
            if part not in active_parts
        ]

    def _all_parts(self) -> list[_Part]:
        return [_Part.from_name(name) for name in self._folder.names()]

    def _parts(self, before: str | None = None) -> list[_Part]:
        parts = _select_covering_parts(self._all_parts())
        return parts[:-1] if parts and parts[-1].label == before else parts

    def _size(self, part: _Part) -> int:
        return (self._folder / part.name).size()

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        return read_segments(
            self._folder, [part.name for part in parts], self._stored_schema
        )

    def _newest(self, df: DataFrame, parts: Sequence[_Part]) -> DataFrame:
        """Deduplicate ``df``, read from ``parts``, keeping the most recently committed row per key."""
        return latest_rows(df, self.keys, ["_commit"]) if len(parts) > 1 else df

    def _combine_newest(self, parts: Sequence[_Part]) -> None:
        """Compact the newest parts into one. An older part is included only once the newer ones total
        at least half its size, so each row is rewritten a logarithmic number of times.
        """
        sizes = [self._size(part) for part in parts]
        start = next(
            (i for i in range(len(parts) - 2) if sizes[i] <= 2 * sum(sizes[i + 1 :])),
            len(parts) - 2,
        )
        compacted_df = self._newest(
            self._scan(parts[start:]).repartitionByRange(*self.keys), parts[start:]
        )
        if start == 0:
            compacted_df = compacted_df.filter("NOT _removed")
        compacted_part = _Part(parts[start].first, parts[-1].last, parts[-1].label)
        append_segment(
            compacted_df.sortWithinPartitions(*self.keys),
            self._folder.path,
            compacted_part.name,
            self._made,
        )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read either plain Parquet written by a batch job or a ``KeyedTable`` maintained by a service."""
    if KeyedTable.exists(spark, path):
        return KeyedTable(spark, path).read().select(*schema.names)
    return read_log(spark, path, schema)
