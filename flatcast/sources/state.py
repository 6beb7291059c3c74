"""Crash-safe state that jobs and streams persist between batches. Supports only one writer at a time."""

import json
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit

from flatcast.schemas import Schema, to_ddl
from flatcast.session import run_concurrently
from flatcast.sources import files
from flatcast.sources.tables import overwrite_partitions, write_parquet
from flatcast.sources.workspace import materialize

PARTITION_COLUMN = "part"

# A reader's snapshot stays valid while up to two newer versions are written.
_NUM_VERSIONS = 3


class StateStore:
    """Parquet tables updated in one atomic commit and partitioned by an integer ``PARTITION_COLUMN``, such as a day.

    Commits are copy-on-write: each writes a new copy of the affected partitions, then a manifest of the current
    copies. The cost is independent of the other partitions, and readers always see a consistent snapshot.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        """Open the latest version. ``version`` numbers commits from 0, and is -1 before the first."""
        self._spark, self._path = spark, path
        manifest_texts = (
            files.read_text(spark, f"{path}/manifest_{slot}.json")
            for slot in range(_NUM_VERSIONS)
        )
        manifests = [json.loads(text) for text in manifest_texts if text.endswith("\n")]
        self.version, self._copies = max(
            manifests, key=lambda manifest: manifest[0], default=(-1, {})
        )

    def read(
        self, table: str, schema: Schema, partitions: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the given partitions of a table (all by default) without listing files in the others."""
        copies = self._copies.get(table, {})
        selected = (
            copies if partitions is None else copies.keys() & map(str, partitions)
        )
        folders = (
            f"{self._path}/{table}/copy={int(partition) * _NUM_VERSIONS + copies[partition]}"
            for partition in selected
        )
        return self._spark.read.schema(to_ddl(schema)).parquet(*folders).select(*schema)

    def replace(self, tables: Mapping[str, DataFrame], afresh: bool = False) -> None:
        """Overwrite the partitions present in ``tables``. With ``afresh``, drop all other partitions and tables."""
        new_copies = run_concurrently(
            self._spark,
            *(partial(self._write, table, df) for table, df in tables.items()),
        )
        retained = {} if afresh else self._copies
        self._copies = retained | {
            table: retained.get(table, {}) | copies
            for table, copies in zip(tables, new_copies)
        }
        self.version += 1
        manifest = json.dumps([self.version, self._copies]) + "\n"
        files.write_text(
            self._spark,
            f"{self._path}/manifest_{self.version % _NUM_VERSIONS}.json",
            manifest,
        )

    def _write(self, table: str, df: DataFrame) -> dict[str, int]:
        df, current = materialize(df), self._copies.get(table, {})
        copies = {
            str(partition): (current.get(str(partition), -1) + 1) % _NUM_VERSIONS
            for partition in collect_partition_values(df, col(PARTITION_COLUMN))
        }
        copy_index = from_json(lit(json.dumps(copies)), "map<string, int>")[
            col(PARTITION_COLUMN).cast("string")
        ]
        versioned_df = df.withColumn(
            "copy", col(PARTITION_COLUMN).cast("bigint") * _NUM_VERSIONS + copy_index
        ).drop(PARTITION_COLUMN)
        overwrite_partitions(versioned_df, f"{self._path}/{table}", "copy")
        return copies


class ExactlyOnceAppender:
    """Appends rows to plain Parquet folders exactly once, so they are safe to use as streaming sources.

    Files are staged next to a commit marker and then moved into the targets one at a time.
    ``record_path`` holds both and must be on the same file system as the targets.
    """

    def __init__(
        self, spark: SparkSession, record_path: str, *target_paths: str
    ) -> None:
        """Complete the last append if it was interrupted, and store its name as ``last_name``."""
        self._spark = spark
        self._record = f"{record_path}/last_append.txt"
        self._targets = {
            f"{record_path}/staged_{index}": path
            for index, path in enumerate(target_paths)
        }
        self.last_name = files.read_text(spark, self._record)
        if self.last_name:
            self._move_in()

    def append(self, batch_name: str, *tables: DataFrame) -> None:
        """Append one table to each target, in order. Do nothing if ``batch_name`` matches the last append."""
        if batch_name == self.last_name:
            return
        files.write_text(self._spark, self._record, "")
        for staging_path, df in zip(self._targets, tables, strict=True):
            write_parquet(df, staging_path)
        files.write_text(self._spark, self._record, batch_name)
        self.last_name = batch_name
        self._move_in()

    def _move_in(self) -> None:
        for staging_path, target_path in self._targets.items():
            files.move_into(self._spark, f"{staging_path}/part-*", target_path)


def collect_partition_values(df: DataFrame, partition_expr: Column) -> list[int]:
    """Collect the distinct partition values to the driver. Their cardinality must be bounded, as with dates."""
    return [value for (value,) in df.select(partition_expr).distinct().collect()]
