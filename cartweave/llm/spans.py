"""Column expressions to find, extract and replace text spans using only built-in functions.

Offsets are in code points, and ends are exclusive. Run time is roughly linear in the text length,
regardless of the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_PAGE_SIZE = 1024
_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, instead of at each use inside its lambdas."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers.

    Appending to an array copies it, so long arrays are scanned within blocks, then across blocks.
    """

    def scan(values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(F.lit(0)),
            lambda acc, value: F.array_append(
                acc, combine(F.element_at(acc, -1), value)
            ),
        )

    def scan_blocks(values: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_BLOCK_SIZE))
        return F.transform(
            block_starts, lambda start: scan(F.slice(values, start, _BLOCK_SIZE))
        )

    def apply_prefixes(blocks: Column, prefixes: Column) -> Column:
        def apply_prefix(block: Column, i: Column) -> Column:
            return F.transform(
                F.slice(block, 2, _BLOCK_SIZE),
                lambda value: combine(prefixes[i], value),
            )

        return F.flatten(F.transform(blocks, apply_prefix))

    def merge_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.element_at(block, -1))
        return let(scan(totals), lambda prefixes: apply_prefixes(blocks, prefixes))

    return let(let(numbers, scan_blocks), merge_blocks)


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a pattern as ``(start, end, value)``."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        end_deltas = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            prefix_scan(end_deltas, lambda a, b: a + b), matches, build_span
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    def build_span(end: Column, value: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def split_into_pages(text: Column) -> Column:
    """Split text into fixed-size pages, so ``substring`` need not scan from the start each time."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_SIZE}}}+"), 0)


def paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """Return the paged text from ``start`` to ``end``, clamped to the text's length."""
    page_offset = start % _PAGE_SIZE
    first_page = ((start - page_offset) / _PAGE_SIZE).cast("int") + 1
    n_pages = ((page_offset + end - start) / _PAGE_SIZE).cast("int") + 1
    return F.substring(
        F.array_join(F.slice(pages, first_page, n_pages), ""),
        page_offset + 1,
        end - start,
    )


def max_end_before(spans: Column) -> Column:
    """For spans sorted by start, return the maximum end before each, then the overall maximum."""
    return F.array_prepend(prefix_scan(spans["end"], lambda a, b: F.greatest(a, b)), 0)


def replace_spans(
    text: Column, spans: Column, marker: Callable[[Column], Column]
) -> Column:
    """Replace each of the sorted spans with a marker; overlapping spans share the first marker."""

    def rebuild_text(pages: Column, max_ends: Column) -> Column:
        def replace_span(span: Column, i: Column) -> Column:
            preceding_text = paged_substring(pages, max_ends[i], span["start"])
            return F.when(
                span["start"] >= max_ends[i], F.concat(preceding_text, marker(span))
            )

        trailing_text = paged_substring(
            pages, F.element_at(max_ends, -1), F.size(pages) * _PAGE_SIZE
        )
        return F.concat(
            F.array_join(F.transform(spans, replace_span), ""), trailing_text
        )

    return let(
        split_into_pages(text),
        lambda pages: let(
            max_end_before(spans), lambda ends: rebuild_text(pages, ends)
        ),
    )
