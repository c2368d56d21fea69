"""Parse the product dump's text lines into blocks, records, links and the catalog.

A block runs from a line beginning ``Id:``, or the top of a file, to the next such line. A record
is a block with a key (ASIN). If a block repeats a field, the last non-null value is used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.functions.text import SPACE, fill_missing, strip, tokens
from cartweave.operators.ordering import with_preceding_max

# Line prefixes that identify the dump's fields.
ID_LABEL = "Id:"
KEY_LABEL = "ASIN:"
TITLE_LABEL = "title:"
GROUP_LABEL = "group:"
SIMILAR_LABEL = "similar:"
FIELD_LABELS = (KEY_LABEL, TITLE_LABEL, GROUP_LABEL, SIMILAR_LABEL)

# Composite key of a block. Sorting by it gives dump order.
BLOCK_KEY = ("file_name", "block")
# Sentinel block number for the lines before a file's first ``Id:`` line.
HEADER_BLOCK = -(2**63)

# Blocks are assigned in chunks of 2**14 line numbers, so that no task sorts a whole file.
CHUNK_BITS = 14

_SIMILAR_PREFIX = f"^{SIMILAR_LABEL}{SPACE}*[0-9]+{SPACE}+"


def strip_lines(lines: DataFrame) -> DataFrame:
    """Return ``(file_name, line_no, text)`` with leading and trailing whitespace stripped."""
    return lines.select("file_name", "line_no", strip("line_text").alias("text"))


def filter_lines_by_prefix(lines: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Keep ``Id:`` lines and lines whose prefix matches one of the regex ``patterns``.

    Most of a dump is irrelevant to any one job, and this drops it before the shuffle.
    """
    return lines.filter(_matches_id_or_prefix(patterns))


def blank_unmatched_lines(lines: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Like :func:`filter_lines_by_prefix`, but blank unmatched lines to preserve line counts."""
    text = F.when(_matches_id_or_prefix(patterns), F.col("line_text")).otherwise("")
    return lines.withColumn("line_text", text)


def assign_blocks(lines: DataFrame) -> DataFrame:
    """Strip each line and add ``block``, the ``line_no`` of its block's ``Id:`` line."""
    block_start = F.when(F.col("text").startswith(ID_LABEL), F.col("line_no"))
    chunk = F.shiftright("line_no", CHUNK_BITS)
    block_lines = with_preceding_max(
        strip_lines(lines), ["file_name"], ["line_no"], chunk, block_start, "block"
    )
    return block_lines.withColumn(
        "block", F.coalesce(block_start, "block", F.lit(HEADER_BLOCK))
    )


def extract_key(text: Column) -> Column:
    """Extract the first token after ``ASIN:``, or null for any other line."""
    return F.get(tokens(extract_field_value(text, KEY_LABEL)), 0)


def extract_field_value(text: Column, label: str) -> Column:
    """Extract the stripped text after a leading ``label``, or null for any other line."""
    return F.when(text.startswith(label), strip(F.substr(text, F.lit(len(label) + 1))))


def extract_similar_keys(text: Column) -> Column:
    """Extract the ASINs after the count on a ``similar:`` line, or null if the line lists none."""
    has_keys = text.startswith(SIMILAR_LABEL) & text.rlike(_SIMILAR_PREFIX)
    return F.when(has_keys, tokens(F.regexp_replace(text, _SIMILAR_PREFIX, "")))


def assemble_blocks(block_lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the output of :func:`assign_blocks` into one row of parsed fields per block.

    ``extra_aggs`` adds aggregates over the block's lines. Lines are aggregated incrementally, so
    memory use is constant regardless of block length.
    """
    text = F.col("text")
    fields = {
        "asin": extract_key(text),
        "title": extract_field_value(text, TITLE_LABEL),
        "product_group": extract_field_value(text, GROUP_LABEL),
        "similar_asins": extract_similar_keys(text),
    }
    last_values = [
        F.max_by(name, F.when(F.isnotnull(name), F.col("line_no"))).alias(name)
        for name in fields
    ]
    return (
        block_lines.withColumns(fields)
        .groupBy(*BLOCK_KEY)
        .agg(
            F.min("line_no").alias("first_line"),
            F.count("*").alias("line_count"),
            *last_values,
            *extra_aggs,
        )
        .withColumn("similar_asins", F.coalesce("similar_asins", F.array()))
    )


def filter_keyed_records(blocks: DataFrame) -> DataFrame:
    """Keep the blocks that have an ASIN, selecting the block key and parsed fields."""
    return blocks.filter(F.isnotnull("asin")).select(
        *BLOCK_KEY, "asin", "title", "product_group", "similar_asins"
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse dump lines into records, shuffling only the field lines."""
    return filter_keyed_records(
        assemble_blocks(assign_blocks(filter_lines_by_prefix(lines, FIELD_LABELS)))
    )


def get_latest_records(
    records: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return ``columns`` from each ASIN's latest record in dump order.

    ``extra_aggs`` are computed over all of the ASIN's records.
    """
    latest = F.max_by(F.struct(*columns), F.struct(*BLOCK_KEY)).alias("last")
    return (
        records.groupBy("asin")
        .agg(latest, *extra_aggs)
        .select("*", "last.*")
        .drop("last")
    )


def fill_missing_text(records: DataFrame) -> DataFrame:
    """Replace null or empty titles and product groups with the missing-value placeholder."""
    return records.withColumns(
        {name: fill_missing(name) for name in ("title", "product_group")}
    )


def catalog(records: DataFrame) -> DataFrame:
    """Deduplicate records to one ``(asin, title, product_group, record_count)`` row per ASIN.

    The title and group both come from the latest record; fields are not merged across records.
    """
    latest = get_latest_records(
        records, ["title", "product_group"], F.count("*").alias("record_count")
    )
    return fill_missing_text(latest).select(
        "asin", "title", "product_group", "record_count"
    )


def links(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode ``similar_asins`` into ``(source_asin, target_asin)`` rows, keeping duplicates."""
    return records.select(
        *extra_columns,
        F.col("asin").alias("source_asin"),
        F.explode("similar_asins").alias("target_asin"),
    )


def _matches_id_or_prefix(patterns: Sequence[str]) -> Column:
    return F.col("line_text").rlike(f"^{SPACE}*+(?:{'|'.join([ID_LABEL, *patterns])})")
