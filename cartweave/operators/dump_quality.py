"""Data quality checks for dump blocks that ingestion would silently drop, overwrite or misparse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions.text import has_text, tokens
from cartweave.operators import dump
from cartweave.operators.joins import join_lookup
from cartweave.workspace import materialize


def find_block_issues(lines: DataFrame) -> DataFrame:
    """Return one ``(file_name, first_line, issue, asin)`` row per issue in each block.

    ``no_key``         an ``Id:`` block has no key and is dropped
    ``several_keys``   more than one key line, usually because an ``Id:`` line is missing
    ``superseded``     a later record has the same key
    ``no_title``       the title is missing or empty; likewise ``no_group``
    ``bad_count``      a similar line's declared count differs from the number of keys it lists
    ``self_link``      the similar list contains the record's own key
    ``repeated_link``  the similar list contains a duplicate key
    """
    similar_tokens = tokens(dump.extract_field_value(F.col("text"), dump.SIMILAR_LABEL))
    count_mismatch = ~F.get(similar_tokens, 0).eqNullSafe(
        (F.array_size(similar_tokens) - 1).cast("string")
    )
    blocks = dump.assemble_blocks(
        dump.assign_blocks(dump.filter_lines_by_prefix(lines, dump.FIELD_LABELS)),
        F.count("asin").alias("key_lines"),
        F.bool_or(count_mismatch).alias("miscounted"),
    )

    similar_asins = F.col("similar_asins")
    record_checks = {
        "several_keys": F.col("key_lines") > 1,
        "no_title": ~has_text("title"),
        "no_group": ~has_text("product_group"),
        "bad_count": F.col("miscounted"),
        "self_link": F.array_contains(similar_asins, F.col("asin")),
        "repeated_link": F.size(F.array_distinct(similar_asins))
        < F.size(similar_asins),
    }
    failed_checks = [
        F.when(check, F.lit(issue)) for issue, check in record_checks.items()
    ]
    issues = F.when(F.isnotnull("asin"), F.array_compact(F.array(*failed_checks))).when(
        F.col("block") != dump.HEADER_BLOCK, F.array(F.lit("no_key"))
    )
    checked_blocks = materialize(
        blocks.select(*dump.BLOCK_KEY, "asin", issues.alias("issues"))
    )

    block_issues = checked_blocks.select(
        *dump.BLOCK_KEY, F.explode("issues").alias("issue"), "asin"
    )
    all_issues = block_issues.unionByName(
        _find_superseded_records(checked_blocks.filter(F.isnotnull("asin")))
    )
    file_starts = lines.groupBy("file_name").agg(F.min("line_no").alias("file_start"))
    return join_lookup(all_issues, file_starts, "file_name").select(
        "file_name",
        F.greatest("block", "file_start").alias("first_line"),
        "issue",
        "asin",
    )


def _find_superseded_records(records: DataFrame) -> DataFrame:
    position = F.struct(*dump.BLOCK_KEY)
    duplicate_keys = (
        records.groupBy("asin")
        .agg(F.max(position).alias("last"), F.count("*").alias("records"))
        .filter(F.col("records") > 1)
    )
    return (
        join_lookup(records, duplicate_keys, "asin")
        .filter(position < F.col("last"))
        .select(*dump.BLOCK_KEY, F.lit("superseded").alias("issue"), "asin")
    )
