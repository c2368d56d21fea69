"""Streaming jobs that update the catalog from dump files and the crawl feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartweave.operators import dump, feed
from cartweave.sources import text_files
from cartweave.streaming.base import StreamJob, UpsertJob
from cartweave.workspace import materialize


class FeedCatalogJob(UpsertJob):
    """Upsert each product's latest crawled page from a stream of ``product_records``."""

    TABLE = "catalog"
    KEYS = ("asin",)
    SCHEMA = (
        "asin string, record_id bigint, crawled_at timestamp, title string, "
        "product_group string, similar_asins array<string>"
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return feed.get_latest_pages(stream)


class DumpIngestJob(StreamJob):
    """Ingest whole dump files from ``text_files.scan_files`` into the catalog and link tables."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.links = self._table(
            "links", "file_name string, source_asin string, target_asin string"
        )
        self.catalog = self._table(
            "catalog",
            "asin string, title string, product_group string, file_name string, block bigint, "
            "record_count bigint, link_count bigint",
            merge=_get_latest_with_totals,
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        lines = dump.filter_lines_by_prefix(
            text_files.position_lines(batch), dump.FIELD_LABELS
        )
        records = materialize(dump.parse_records(self._store(lines)))
        records_with_counts = dump.fill_missing_text(records).withColumns(
            {"record_count": F.lit(1), "link_count": F.size("similar_asins")}
        )
        self.links.commit(dump.links(records, "file_name"), batch_id)
        self.catalog.commit(_get_latest_with_totals(records_with_counts), batch_id)

    def result(self) -> DataFrame:
        return self.catalog.read().select(
            "asin", "title", "product_group", "file_name", "record_count", "link_count"
        )


def _get_latest_with_totals(records: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("record_count", "link_count")]
    return dump.get_latest_records(
        records, ["title", "product_group", *dump.BLOCK_KEY], *sum_exprs
    )
