"""Streaming count aggregations over ``purchases``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartweave.functions.numbers import total
from cartweave.functions.times import utc_day
from cartweave.operators import sharding
from cartweave.operators.baskets import PAIR, basket_lines
from cartweave.operators.joins import join_lookup
from cartweave.operators.ordering import top_k_per_group
from cartweave.operators.pairs import pairs_within
from cartweave.sources.versioned_table import sum_by, upsert_by
from cartweave.streaming.base import StreamJob, UpsertJob
from cartweave.workspace import materialize


class CustomerRatingsJob(UpsertJob):
    """Maintains the customer-product rating matrix, deduplicating lines by ``purchase_id``."""

    TABLE = "ratings"
    KEYS = ("customer_code", "asin")
    SCHEMA = "customer_code string, asin string, rating double, units bigint, last_ordered_at timestamp"

    def prepare(self, stream: DataFrame) -> DataFrame:
        lines = stream.dropna(subset=self.KEYS).dropDuplicates(["purchase_id"])
        return lines.groupBy(*self.KEYS).agg(
            F.count("*").cast("double").alias("rating"),
            total("quantity").alias("units"),
            F.max("ordered_at").alias("last_ordered_at"),
        )


class PairCountsJob(StreamJob):
    """Counts the orders that contain each product pair.

    Each batch adds only the pairs with at least one product not already stored for that order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.members = self._table("basket_members", "order_id bigint, asin string")
        self.pairs = self._table(
            "pairs", "asin_a string, asin_b string, order_count bigint", sum_by(*PAIR)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return basket_lines(stream)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Filter on the batch's order ID range so Parquet can skip files of older orders.
        min_id, max_id = batch.agg(F.min("order_id"), F.max("order_id")).first()
        stored = self.members.read(before=batch_id)
        stored = stored.filter(F.col("order_id").between(min_id, max_id))
        stored = join_lookup(
            stored, batch.select("order_id").distinct(), "order_id", "left_semi"
        )
        members = materialize(
            stored.withColumn("known", F.lit(True))
            .union(batch.withColumn("known", F.lit(False)))
            .groupBy("order_id", "asin")
            .agg(F.bool_or("known").alias("known"))
        )
        # New products sort before known ones, so a pair is new exactly when its first product is.
        flagged = members.select("order_id", F.struct("known", "asin").alias("member"))
        new_pairs = (
            pairs_within(flagged, ["order_id"], "member")
            .filter(~F.col("first.known"))
            .select(
                F.least("first.asin", "second.asin"),
                F.greatest("first.asin", "second.asin"),
            )
            .toDF(*PAIR)
        )
        self.members.commit(members.filter(~F.col("known")).drop("known"), batch_id)
        self.pairs.commit(
            new_pairs.groupBy(*PAIR).agg(F.count("*").alias("order_count")), batch_id
        )

    def result(self) -> DataFrame:
        return self.pairs.read()


class TrendingJob(StreamJob):
    """Tracks the top ``k`` products by purchase count per sliding window of ``days`` UTC days.

    Counts never decrease, so a window's new top k can be computed from its stored top k and the
    products whose counts just changed. A late-arriving line updates every window it falls in.
    """

    def __init__(self, spark: SparkSession, folder: str, days: int = 7, k: int = 10):
        super().__init__(spark, folder)
        self.days, self.k = days, k
        # Each line fans out to one count per window, so scale down the rows per task.
        self.task_rows = sharding.GROUPED_TASK_ROWS // days
        self.shelves = self._table(
            "trending",
            "window_start date, rank int, asin string, purchase_lines bigint",
            upsert_by("window_start", "rank"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        lines = stream.select(
            "purchase_id", "asin", utc_day("ordered_at").alias("day")
        ).dropna()
        window_starts = F.array(
            *(F.date_sub("day", offset) for offset in range(self.days))
        )
        return (
            lines.dropDuplicates(["purchase_id"])
            .select(F.explode(window_starts).alias("window_start"), "asin")
            .groupBy("window_start", "asin")
            .agg(F.count("*").alias("purchase_lines"))
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch_top_k = self._store(self._leaders(batch))
        stored = self.shelves.read(before=batch_id).join(
            batch_top_k, "window_start", "left_semi"
        )
        counts = (
            stored.unionByName(batch_top_k)
            .groupBy("window_start", "asin")
            .agg(F.max("purchase_lines").alias("purchase_lines"))
        )
        self.shelves.commit(self._leaders(counts), batch_id)

    def result(self) -> DataFrame:
        return self.shelves.read()

    def _leaders(self, counts: DataFrame) -> DataFrame:
        return top_k_per_group(
            counts, ["window_start"], [F.desc("purchase_lines"), "asin"], self.k
        )
