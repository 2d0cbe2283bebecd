"""Parquet tables with atomic, numbered commits.

Each commit is written to its own directory and becomes visible once Spark adds the ``_SUCCESS`` marker. Partial
writes are never read and replayed commits are skipped, so a stream that uses its batch ID as the commit ID gets
exactly-once writes. Concurrent writers are not supported.

Compaction is size-tiered: once enough directories accumulate, the newest are merged into one, and older ones are
included only if they are no larger. This keeps the directory count low without rewriting a large table for small commits.
"""

import re
import uuid
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from winnowry import filesystem
from winnowry.workspace import create_small_dataframe

NO_COMMIT = -1
FOLDERS_PER_COMPACTION = 16
N_BUCKETS = 32

_COMMIT_RANGE_PATTERN = re.compile(r"(.*/commits-(\d+)-(\d+)-\w+)/_SUCCESS")


class _CommitRange(NamedTuple):
    """A directory covering commits ``first`` to ``last``, inclusive."""

    first: int
    last: int
    path: str


class AppendTable:
    """An append-only table holding the union of its commits, hash-partitioned on ``bucket_by`` if it is set.

    Superseded directories written by this instance are deleted one compaction later, so that in-flight reads can
    finish. Those from earlier runs are not deleted; use ``superseded`` to list them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        bucket_by: str | None = None,
        folders_per_join: int = FOLDERS_PER_COMPACTION,
    ):
        self.spark = spark
        self.path = path
        self._stored_schema = f"{schema}, commit BIGINT"
        self._bucket_by = bucket_by
        self._folders_per_join = folders_per_join
        self._own: set[str] = set()
        self._own_superseded: set[str] = set()

    def last_commit(self) -> int:
        return max((part.last for part in self._parts()), default=NO_COMMIT)

    def holds(self, commit_id: int) -> bool:
        return any(part.first <= commit_id <= part.last for part in self._parts())

    def commit(self, commit_id: int, df: DataFrame) -> None:
        """Write ``df`` as commit ``commit_id``, unless that commit already exists."""
        if not self.holds(commit_id):
            self._write(commit_id, commit_id, _with_commit_number(df, commit_id))
            self._join_small_parts()

    def changes(
        self, after: int = NO_COMMIT, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Return rows committed after ``after`` with their ``commit`` ID, pruning files to ``buckets`` if given."""
        df = self._read(
            [part for part in self._live_parts() if part.last > after], buckets
        )
        return df if after == NO_COMMIT else df.filter(col("commit") > after)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later commits do not affect the returned DataFrame."""
        return self.changes().drop("commit")

    def buckets_of(self, df: DataFrame) -> list[int]:
        return [bucket for (bucket,) in df.select(self._bucket()).distinct().collect()]

    def superseded(self) -> list[str]:
        """List the directories superseded by compaction."""
        return sorted(
            part.path for part in set(self._parts()) - set(self._live_parts())
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(self._bucket_by), N_BUCKETS)

    def _parts(self) -> list[_CommitRange]:
        matches = map(
            _COMMIT_RANGE_PATTERN.fullmatch,
            filesystem.glob(self.spark, f"{self.path}/*/_SUCCESS"),
        )
        return [
            _CommitRange(int(match[2]), int(match[3]), match[1])
            for match in matches
            if match
        ]

    def _live_parts(self) -> list[_CommitRange]:
        live_parts: list[_CommitRange] = []
        for part in sorted(self._parts(), key=lambda part: (part.first, -part.last)):
            if not live_parts or part.last > live_parts[-1].last:
                live_parts.append(part)
        return live_parts

    def _read(
        self, parts: list[_CommitRange], buckets: Collection[int] | None = None
    ) -> DataFrame:
        paths = [part.path for part in parts]
        if buckets is not None:
            bucket_dirs = (
                bucket_dir
                for path in paths
                for bucket_dir in filesystem.glob(self.spark, f"{path}/bucket=*")
            )
            paths = [
                bucket_dir
                for bucket_dir in bucket_dirs
                if int(bucket_dir.rpartition("=")[2]) in buckets
            ]
        if not paths:
            return create_small_dataframe(self.spark, [], self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(self, first_commit: int, last_commit: int, df: DataFrame) -> None:
        path = (
            f"{self.path}/commits-{first_commit}-{last_commit}-{uuid.uuid4().hex[:12]}"
        )
        writer = df.write
        if self._bucket_by:
            writer = (
                df.withColumn("bucket", self._bucket())
                .hint("rebalance", "bucket")
                .write.partitionBy("bucket")
            )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            path
        )
        self._own.update(filesystem.glob(self.spark, path))

    def _join_small_parts(self) -> None:
        remaining = self._live_parts()
        to_compact = []
        total_bytes = 0
        if len(remaining) <= self._folders_per_join:
            return
        while remaining:
            part_bytes = filesystem.size_in_bytes(self.spark, remaining[-1].path)
            if len(to_compact) >= 2 and part_bytes > total_bytes:
                break
            to_compact.insert(0, remaining.pop())
            total_bytes += part_bytes
        compacted_df = (
            self._read(to_compact) if remaining else self._whole(to_compact[-1].last)
        )
        self._write(
            to_compact[0].first, to_compact[-1].last, compacted_df.hint("rebalance")
        )
        for path in self._own_superseded:
            filesystem.delete_directory(self.spark, path)
        self._own_superseded = self._own & {part.path for part in to_compact}
        self._own -= self._own_superseded

    def _whole(self, last_commit: int) -> DataFrame:
        """Return the rows that replace all commits in a full compaction."""
        return self.changes()


class MergeTable(AppendTable):
    """A merge-on-read table of upserts, increments or deletes, which ``resolve`` merges into the current rows.

    Once the deltas are as large as the base data, compaction replaces both with the resolved table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        resolve: Callable[[DataFrame], DataFrame],
        **table_options,
    ):
        super().__init__(spark, path, schema, **table_options)
        self._resolve = resolve

    def holds(self, commit_id: int) -> bool:
        return commit_id <= self.last_commit()

    def read(self) -> DataFrame:
        return self._resolve(self.changes()).drop("commit")

    def _whole(self, last_commit: int) -> DataFrame:
        return _with_commit_number(self.read(), last_commit)


def _with_commit_number(df: DataFrame, commit_id: int) -> DataFrame:
    return df.withColumn("commit", lit(commit_id).cast("long"))
