"""Streaming jobs over ``purchases``: follow-up recommendations, sessions and conversions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartweave.functions.times import micros
from cartweave.operators import journeys
from cartweave.operators.joins import join_lookup
from cartweave.sources.versioned_table import upsert_by
from cartweave.streaming.base import StreamJob
from cartweave.workspace import materialize


class FollowUpJob(StreamJob):
    """Joins deduplicated purchase lines to the ``exports.follow_ups`` rows for their product."""

    def __init__(self, spark: SparkSession, folder: str, follow_ups: DataFrame):
        super().__init__(spark, folder)
        self.follow_ups = materialize(follow_ups)
        self.answers = self._table(
            "answers", "purchase_id bigint, rank int, rec_asin string, title string"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.select("purchase_id", "asin")
            .dropna()
            .dropDuplicates(["purchase_id"])
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        recommendations = join_lookup(self._store(batch), self.follow_ups, "asin").drop(
            "asin"
        )
        self.answers.commit(recommendations, batch_id)

    def result(self) -> DataFrame:
        return self.answers.read()


class SessionsJob(StreamJob):
    """Sessionizes purchases by customer. A late-arriving line may extend a session or merge two.

    Spark's session windows emit nothing until a watermark closes them, so sessions are upserted
    into a table instead. A session merged into another becomes a tombstone (null
    ``purchase_lines``) that is filtered out on read. ``end_time`` is a numeric copy of
    ``session_end`` that lets Parquet skip old files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = journeys.SESSION_GAP
    ):
        super().__init__(spark, folder)
        self.gap = gap
        self.sessions = self._table(
            "sessions",
            "customer_code string, session_start timestamp, session_end timestamp, "
            "purchase_lines bigint, asins array<string>, end_time bigint",
            upsert_by("customer_code", "session_start"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return journeys.customer_lines(stream)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        new_lines = self._store(batch)
        stored = self.sessions_near(new_lines, before=batch_id)
        changes = journeys.session_changes(stored, new_lines, self.gap)
        self.sessions.commit(
            changes.withColumn("end_time", F.unix_micros("session_end")), batch_id
        )

    def sessions_near(self, lines: DataFrame, before: int | None = None) -> DataFrame:
        """Return the stored sessions that ``lines`` could merge into, without scanning older ones.

        A session's end time never decreases between versions. If any version passes the end-time
        filter, the current one does too, so versions can be filtered before they are merged.
        """
        timed_lines = lines.withColumn("time", F.unix_micros("ordered_at"))
        gap = micros(self.gap)
        (min_end_time,) = timed_lines.agg(F.min("time") - gap).first()
        starts_in_range = F.unix_micros("session_start") <= F.col("latest") + gap
        ends_in_range = F.col("end_time") >= F.col("earliest") - gap

        def filter_candidates(versions: DataFrame) -> DataFrame:
            recent = versions.filter(F.col("end_time") >= F.lit(min_end_time))
            return _filter_by_time_range(
                recent,
                _get_customer_time_ranges(timed_lines),
                starts_in_range & ends_in_range,
            )

        return _drop_merged_sessions(self.sessions.read(before, only=filter_candidates))

    def result(self) -> DataFrame:
        return _drop_merged_sessions(self.sessions.read())


class ConversionsJob(StreamJob):
    """Attributes purchases to earlier recommendations in ``served``.

    ``served`` is the output of ``exports.decode_recommendation_lists``. A batch can affect only
    its own customers, from their earliest new line to one conversion window after their latest,
    so only those lines are recomputed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        served: DataFrame,
        window: timedelta = journeys.CONVERSION_WINDOW,
    ):
        super().__init__(spark, folder)
        self.served = materialize(served)
        self.window = window
        self.lines = self._table(
            "lines",
            "purchase_id bigint, customer_code string, asin string, time bigint",
        )
        self.conversions = self._table(
            "conversions",
            "purchase_id bigint, trigger_id bigint, rank int",
            upsert_by("purchase_id"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        lines = journeys.customer_lines(stream)
        return lines.withColumn("time", F.unix_micros("ordered_at")).drop("ordered_at")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        new_lines = self._store(batch)
        earliest, latest = new_lines.agg(F.min("time"), F.max("time")).first()
        if earliest is None:
            return
        time = F.col("time")
        window = micros(self.window)
        time_ranges = _get_customer_time_ranges(new_lines)
        # Filter on the batch's overall time range so Parquet can skip files outside it.
        stored = self.lines.read(before=batch_id)
        stored = stored.filter(time.between(earliest - window, latest + window))
        in_range = time.between(F.col("earliest") - window, F.col("latest") + window)
        candidate_lines = materialize(
            _filter_by_time_range(stored, time_ranges, in_range).unionByName(new_lines)
        )

        conversions = journeys.conversions(candidate_lines, self.served, self.window)
        updates = _filter_by_time_range(
            conversions, time_ranges, time >= F.col("earliest")
        )
        self.lines.commit(new_lines, batch_id)
        self.conversions.commit(updates.drop("customer_code", "time"), batch_id)

    def result(self) -> DataFrame:
        return self.conversions.read()


def _drop_merged_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.filter(F.isnotnull("purchase_lines")).drop("end_time")


def _get_customer_time_ranges(lines: DataFrame) -> DataFrame:
    time_bounds = F.min("time").alias("earliest"), F.max("time").alias("latest")
    return lines.groupBy("customer_code").agg(*time_bounds)


def _filter_by_time_range(
    df: DataFrame, time_ranges: DataFrame, condition: Column
) -> DataFrame:
    """Filter ``df`` by a condition on each customer's ``earliest`` and ``latest`` new line time."""
    return (
        join_lookup(df, time_ranges, "customer_code")
        .filter(condition)
        .select(*df.columns)
    )
