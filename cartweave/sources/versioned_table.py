"""A merge-on-read Parquet table with atomic, versioned commits.

Each commit writes only the changed rows to its own folder, so its cost scales with the size
of the change and a failure cannot corrupt existing data. Commits are merged at read time.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartweave.sources import filesystem

VERSION = "table_version"

_SEGMENT_NAME = re.compile(r"(?P<first>\d+)-(?P<last>\d+)\.(?P<level>\d+)")

MergeFunction = Callable[[DataFrame], DataFrame]


def upsert_by(*keys: str) -> MergeFunction:
    """Return a merge function that keeps the most recently committed row for each key."""

    def merge(changes: DataFrame) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc(VERSION))
        )
        return (
            changes.withColumn("_age", recency_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )

    return merge


def sum_by(*keys: str) -> MergeFunction:
    """Return a merge function that sums each key's value columns across commits."""

    def merge(changes: DataFrame) -> DataFrame:
        value_cols = [name for name in changes.columns if name not in (*keys, VERSION)]
        return changes.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in value_cols)
        )

    return merge


class _Segment(NamedTuple):
    """A folder containing commits ``first`` through ``last``, compacted ``level`` times."""

    last: int
    level: int
    first: int

    @property
    def name(self) -> str:
        return f"{self.first:010d}-{self.last:010d}.{self.level}"


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer versioned table with tiered compaction.

    ``merge`` combines rows from consecutive commits; without it, the table is append-only. Every
    ``compact_every`` segments at one level are compacted into one at the next, so a read opens
    a logarithmic number of segments. Cleanup of superseded segments is left to a retention policy.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: MergeFunction | None = None
    compact_every: int = 10

    def commit(self, df: DataFrame, version: int | None = None) -> bool:
        """Commit ``df`` as ``version``, which defaults to the next version.

        Returns ``False`` without writing if that version or a later one is already committed,
        which makes micro-batch retries idempotent.
        """
        segments = self._segments()
        next_version = segments[0].last + 1 if segments else 0
        version = next_version if version is None else version
        if version < next_version:
            return False
        segments.insert(0, self._write(df, _Segment(version, 0, version)))

        fan_in = self.compact_every
        while (
            len(segments) >= fan_in and segments[0].level >= segments[fan_in - 1].level
        ):
            compacted = _Segment(
                version, segments[0].level + 1, segments[fan_in - 1].first
            )
            segments[:fan_in] = [
                self._write(self._merged(segments[:fan_in]), compacted)
            ]
        return True

    def read(
        self, before: int | None = None, only: MergeFunction | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding version ``before``.

        ``only`` filters rows before the merge to reduce its cost. If it keeps any row for a key,
        it must keep all rows that determine that key's merged result.
        """
        return self._merged(self._segments(before), only)

    def _merged(
        self, segments: list[_Segment], only: MergeFunction | None = None
    ) -> DataFrame:
        folders = [f"{self.path}/{segment.name}" for segment in segments]
        df = self.spark.read.schema(f"{self.schema}, {VERSION} bigint").parquet(
            *folders
        )
        df = only(df) if only else df
        return (self.merge(df) if self.merge else df).drop(VERSION)

    def _write(self, df: DataFrame, segment: _Segment) -> _Segment:
        writer = df.withColumn(VERSION, F.lit(segment.last).cast("bigint")).write
        folder = f"{self.path}/{segment.name}"
        filesystem.write_once(self.spark, folder, writer.mode("overwrite").parquet)
        return segment

    def _segments(self, before: int | None = None) -> list[_Segment]:
        """Return the fewest complete segments that cover each commit exactly once, newest first."""
        matches = map(
            _SEGMENT_NAME.fullmatch, filesystem.list_names(self.spark, self.path)
        )
        candidates = [
            _Segment(*(int(m[field]) for field in _Segment._fields))
            for m in matches
            if m
        ]
        selected = []
        for segment in sorted(candidates, reverse=True):
            is_in_range = before is None or segment.last < before
            if is_in_range and filesystem.is_complete(
                self.spark, f"{self.path}/{segment.name}"
            ):
                selected.append(segment)
                before = segment.first
        return selected
