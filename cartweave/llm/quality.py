"""Text quality filters based on word counts, line counts and Zstandard compression ratio bands.

The compression ratio of prose depends mostly on its length. A much lower ratio indicates
repetitive text, and a much higher one indicates noise, such as encoded binary data.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    parent_indices,
    concat_ranges,
    row_sums,
    to_struct_array,
    to_bytes,
)
from cartweave.llm.columns import map_text, sanitized_text, with_struct_fields
from cartweave.llm.words import NOT_WHITE_SPACE, Characters, Words

SYMBOLS = r"[#*$%&|<>]"

# (length in bytes, min ratio, max ratio) for prose, where ratio = compressed size / length.
PROSE_BANDS = (
    (64, 0.45, 1.30),
    (256, 0.36, 0.86),
    (512, 0.32, 0.77),
    (1_024, 0.28, 0.71),
    (4_096, 0.22, 0.63),
    (16_384, 0.18, 0.58),
    (65_536, 0.15, 0.56),
)

_MIN_TEXTS_PER_BAND = 20
# IQR multiplier for Tukey's outer fence, and a fence's minimum relative margin below the median.
_FENCE_IQR_MULTIPLIER = 3
_MIN_MARGIN = 0.08
_INNER_FENCE_IQR_MULTIPLIER = 1.5
_RATIOS_SCHEMA = "whole double, chunks array<double>"
_ASSESSMENT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, reason string, "
    "compression_ratio double, chunk_ratio double, n_chunks bigint, n_repetitive_chunks bigint, "
    "n_incompressible_chunks bigint"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them
    in repeated trigrams. The text's compression ratio must also be within the band for its length,
    and the fraction of chunks outside their own band must not exceed ``max_bad_chunks``.
    Limits are interpolated over log length and held constant outside the listed range.

    ``floors`` are additional lower bounds, as ``(length, ratio)``. Longer prose compresses better,
    so a text exceeding their maximum length is checked in segments of that length.
    ``chunk_floors`` are the equivalent bounds for chunks, keyed by the length of the full text.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_bad_chunks: float = 1 / 3
    level: int = 3
    floors: tuple[tuple[int, float], ...] = ()
    chunk_floors: tuple[tuple[int, float], ...] = ()

    def limits(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum compression ratio allowed at each length."""
        band_lengths, min_ratios, max_ratios = np.array(sorted(self.bands)).T
        log_lengths = np.log(np.maximum(lengths, 1))
        return np.interp(log_lengths, np.log(band_lengths), min_ratios), np.interp(
            log_lengths, np.log(band_lengths), max_ratios
        )

    def outside(
        self, lengths: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the compressed sizes below and above the band for their length."""
        min_ratios, max_ratios = self.limits(lengths)
        return sizes < lengths * min_ratios, sizes > lengths * max_ratios


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add text statistics, compression metrics, a ``kept`` flag and any rejection ``reason``.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line. Chunks cover the full text, with the last one aligned to its end; a text
    shorter than one chunk has none. Limits are inclusive. A null text is treated as empty: it has
    no ratio and fails the minimum word count. Rows are evaluated independently, so duplicates get
    identical results and empty input returns an empty DataFrame. Existing columns are preserved,
    including nulls, unless an output column of the same name overwrites them.
    """
    return with_struct_fields(docs, _assessment_column(rules))


def remove_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with their columns unchanged."""
    return docs.where(_assessment_column(rules)["kept"])


def calibrate_lower_bounds(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> QualityRules:
    """Return ``rules`` with lower bounds that reject texts far more repetitive than the corpus.

    Fixed bands must accept any prose, so they miss text padded with symbols or separators. This
    bins all in-band texts by half octave of length and raises the lower bound to Tukey's outer
    fence of their ratios. A diverse corpus has a wide interquartile range and is barely affected.
    Upper bounds are unchanged, because noise is equally incompressible in any corpus.

    Every length gets a lower bound: sparse bins are pooled with their neighbours, and empty bins
    use the nearest fences. The rules are returned unchanged only if the corpus has fewer than 20
    in-band texts. Null and empty texts are ignored.

    Chunks have a fixed size, so all chunks of these texts share one lower bound. It is the inner
    fence, because rejection takes several bad chunks; where one is enough, the outer fence is used.
    """
    capped_length = F.least(
        F.octet_length(sanitized_text()), F.lit(max(rules.bands)[0])
    )
    length_bin = F.round(2 * F.log2(capped_length)).cast("int").alias("step")
    metrics = docs.select(
        length_bin,
        map_text(partial(_normalised_ratios, rules), _RATIOS_SCHEMA).alias("found"),
    )
    ratios = F.array_prepend("found.chunks", F.round("found.whole", 3))
    exploded = metrics.select("step", F.posexplode(ratios).alias("place", "ratio"))
    counts = exploded.groupBy(
        (F.col("place") > 0).alias("is_chunk"), "step", "ratio"
    ).count()
    histogram = np.array(sorted(counts.dropna().collect()), float).reshape(-1, 4)
    text_hist, chunk_hist = (
        histogram[histogram[:, 0] == is_chunk, 1:].T for is_chunk in (0, 1)
    )
    fences = _fences_by_length(*text_hist)
    if not fences:
        return rules
    lengths = sorted({length for length, *_ in (*rules.bands, *fences)})
    floors = _lower_bounds_at_lengths(fences, lengths) * np.mean(
        rules.limits(lengths), axis=0
    )
    return replace(
        rules,
        floors=tuple(zip(lengths, floors.tolist())),
        chunk_floors=_chunk_lower_bounds(rules, text_hist, chunk_hist),
    )


def calibrate_bands(
    docs: DataFrame, rules: QualityRules = QualityRules(), tolerance: float = 0.15
) -> QualityRules:
    """Return ``rules`` with bands of ``tolerance`` around the corpus's median ratio per length.

    Use this for text that compresses differently from prose, or consistently enough for narrower
    bands. Medians are accurate to 0.001 and cover all texts that pass the base rules, binned by
    half octave of length. Each text's mean chunk ratio is counted in the bin for the chunk size.
    Bins with fewer than 20 texts get no band; if no bin has enough, the bands are unchanged.
    """
    byte_length = F.octet_length(sanitized_text()).alias("bytes")
    metrics = docs.select(byte_length, _assessment_column(rules).alias("found")).where(
        "NOT found.base_failed"
    )
    ratios = metrics.selectExpr(
        f"stack(2, bytes, found.compression_ratio, {rules.chunk_bytes}, found.chunk_ratio)"
    ).toDF("bytes", "ratio")
    length_bin = F.round(2 * F.log2("bytes")).alias("step")
    counts = ratios.groupBy(length_bin, F.round("ratio", 3).alias("ratio")).count()
    medians = (
        counts.dropna()
        .groupBy("step")
        .agg(F.percentile("ratio", 0.5, F.col("count")), F.sum("count").alias("texts"))
        .where(F.col("texts") >= _MIN_TEXTS_PER_BAND)
    )
    bands = tuple(
        (
            round(2 ** (length_bin / 2)),
            median * (1 - tolerance),
            median * (1 + tolerance),
        )
        for length_bin, median, _ in sorted(medians.collect())
    )
    return replace(rules, bands=bands or rules.bands)


def _fences_by_length(
    length_bins: np.ndarray, ratios: np.ndarray, texts: np.ndarray
) -> tuple[tuple[int, float], ...]:
    """Compute ``(length, fence)`` per half octave from text counts by length bin and ratio.

    Duplicates can dominate two adjacent bins and collapse their interquartile range, and noise can
    widen it. Each bin's weight is therefore capped at the minimum pool size, and each pool uses the
    median fence of the five nearest pools. The two shortest pools, where ratios vary most, use the
    lowest fence of the nearest three, as do all pools if there are fewer than five.
    """
    if texts.sum() < _MIN_TEXTS_PER_BAND:
        return ()
    length_bins, bin_index = np.unique(length_bins, return_inverse=True)
    bin_counts = np.bincount(bin_index, texts)
    weights = texts * np.minimum(1, _MIN_TEXTS_PER_BAND / bin_counts)[bin_index]
    pools = _pool_length_bins(bin_counts)
    pool_masks = (pools[bin_index] == pool for pool in np.unique(pools))
    fences = [
        _lower_fence(ratios[mask], weights[mask], _FENCE_IQR_MULTIPLIER)
        for mask in pool_masks
    ]

    def smooth_fence(pool: int) -> float:
        window, rank = (5, 2) if pool >= 2 and len(fences) >= 5 else (3, 0)
        start = max(0, min(pool - window // 2, len(fences) - window))
        return sorted(fences[start : start + window])[rank]

    return tuple(
        (round(2 ** (length_bin / 2)), smooth_fence(pool))
        for length_bin, pool in zip(length_bins, pools)
    )


def _chunk_lower_bounds(
    rules: QualityRules, text_hist: np.ndarray, chunk_hist: np.ndarray
) -> tuple[tuple[int, float], ...]:
    """Compute chunk lower bounds from ``(length bin, ratio, count)`` text and chunk histograms.

    The total weight of a bin's chunks is its text count, capped at the minimum pool size, so that
    neither duplicates nor a single huge text can dominate the quartiles.
    """
    (text_bins, _, text_counts), (chunk_bins, ratios, chunk_counts) = (
        text_hist,
        chunk_hist,
    )
    if not len(chunk_bins):
        return ()
    chunk_bins = chunk_bins.astype(int)
    bin_weights = np.minimum(
        np.bincount(text_bins.astype(int), text_counts), _MIN_TEXTS_PER_BAND
    )
    weights = (
        bin_weights[chunk_bins]
        * chunk_counts
        / np.bincount(chunk_bins, chunk_counts)[chunk_bins]
    )
    outer_fence, inner_fence = (
        _lower_fence(ratios, weights, k)
        for k in (_FENCE_IQR_MULTIPLIER, _INNER_FENCE_IQR_MULTIPLIER)
    )
    if not rules.max_bad_chunks:
        return ((rules.chunk_bytes, outer_fence),)
    outer_fence_max_length = rules.chunk_bytes * max(
        1, int(1 / rules.max_bad_chunks - 1e-9)
    )
    return (outer_fence_max_length, outer_fence), (
        outer_fence_max_length + 1,
        inner_fence,
    )


def _lower_fence(
    ratios: np.ndarray, weights: np.ndarray, iqr_multiplier: float
) -> float:
    quartiles = np.quantile(
        ratios, [0.25, 0.5, 0.75], weights=weights, method="inverted_cdf"
    )
    q1, median, q3 = quartiles.tolist()
    return min(q1 - iqr_multiplier * (q3 - q1), (1 - _MIN_MARGIN) * median)


def _pool_length_bins(bin_counts: np.ndarray) -> np.ndarray:
    """Assign consecutive bins to pools with enough texts, merging any remainder into the last."""
    pools, n_full_pools, pool_size = [], 0, 0
    for count in bin_counts:
        pools.append(n_full_pools)
        pool_size += count
        if pool_size >= _MIN_TEXTS_PER_BAND:
            n_full_pools, pool_size = n_full_pools + 1, 0
    return np.minimum(pools, n_full_pools - 1)


def _lower_bounds_at_lengths(
    floors: tuple[tuple[int, float], ...], lengths: np.ndarray
) -> np.ndarray:
    """Interpolate the lower bound at each length, or return zeros if ``floors`` is empty."""
    floor_lengths, min_ratios = np.array(sorted(floors) or [(1, 0)]).T
    return np.interp(np.log(np.maximum(lengths, 1)), np.log(floor_lengths), min_ratios)


def _assessment_column(rules: QualityRules) -> Column:
    return map_text(partial(_assess_batch, rules), _ASSESSMENT_SCHEMA)


def _assess_batch(rules: QualityRules, texts: pa.Array) -> pa.Array:
    characters = Characters(texts)
    in_word = characters.matching(NOT_WHITE_SPACE)
    words = characters.runs(in_word)
    n_words = np.diff(words.bounds)
    n_repeat_words = _count_repeated_words(words)

    data, bounds = to_bytes(texts)
    lengths = np.diff(bounds)
    sizes = _compressed_sizes(data, bounds[:-1], bounds[1:], rules.level)
    repetitive, incompressible = rules.outside(lengths, sizes)
    if rules.floors:
        segment_lengths, ratios = _measure_segment_compression(
            data, bounds, sizes, max(rules.floors)[0], rules.level
        )
        repetitive |= ratios < _lower_bounds_at_lengths(rules.floors, segment_lengths)
    n_chunks, chunk_sizes, n_low, n_high = _measure_chunk_compression(
        data, bounds, rules
    )
    too_many_bad_chunks = n_low + n_high > rules.max_bad_chunks * n_chunks

    failures = {
        "too_few_words": n_words < rules.min_words,
        "repeated_words": 100 * n_repeat_words > rules.max_repeat_percent * n_words,
        "repetitive": repetitive,
        "incompressible": incompressible,
        "repetitive_chunks": too_many_bad_chunks & (n_low >= n_high),
        "incompressible_chunks": too_many_bad_chunks,
    }
    failed = np.array(list(failures.values()))
    passed = ~failed.any(axis=0)
    return to_struct_array(
        n_words=n_words,
        word_chars=characters.count(in_word),
        n_symbols=characters.count(characters.matching(SYMBOLS)),
        n_dup_lines=_count_duplicate_lines(
            characters.runs(characters.matching(r"[^\n]"))
        ),
        n_repeat_words=n_repeat_words,
        base_failed=failures["too_few_words"] | failures["repeated_words"],
        kept=passed,
        reason=pa.array(list(failures)).take(
            pa.array(failed.argmax(axis=0), mask=passed)
        ),
        compression_ratio=_safe_divide(sizes, lengths),
        chunk_ratio=_safe_divide(chunk_sizes, n_chunks * rules.chunk_bytes),
        n_chunks=n_chunks,
        n_repetitive_chunks=n_low,
        n_incompressible_chunks=n_high,
    )


def _normalised_ratios(rules: QualityRules, texts: pa.Array) -> pa.Array:
    """Return text ratios divided by their band midpoint, to compare lengths, and raw chunk ratios.

    All ratios of an out-of-band text are null, as is the ratio of any out-of-band chunk.
    """
    data, bounds = to_bytes(texts)
    lengths = np.diff(bounds)
    sizes = _compressed_sizes(data, bounds[:-1], bounds[1:], rules.level)
    out_of_band = np.any(rules.outside(lengths, sizes), axis=0)
    segment_lengths, ratios = _measure_segment_compression(
        data, bounds, sizes, max(rules.bands)[0], rules.level
    )
    chunk_bounds, chunk_sizes = _compressed_chunk_sizes(
        data, bounds, rules.chunk_bytes, rules.level
    )
    is_excluded = out_of_band[parent_indices(chunk_bounds)] | np.any(
        rules.outside(rules.chunk_bytes, chunk_sizes), axis=0
    )
    return to_struct_array(
        whole=pa.array(
            ratios / np.mean(rules.limits(segment_lengths), axis=0), mask=out_of_band
        ),
        chunks=to_list_array(
            pa.array(chunk_sizes / rules.chunk_bytes, mask=is_excluded), chunk_bounds
        ),
    )


def _safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> pa.Array:
    return pa.array(numerators / np.maximum(denominators, 1), mask=denominators == 0)


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text."""
    text_index = parent_indices(words.bounds)
    codes = words.codes
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(text_index[:-2] == text_index[2:])
    # Factorise the bigrams first so that the trigram key fits in 64 bits.
    bigram_ids = pd.factorize(
        (text_index[starts] * vocab_size + codes[starts]) * vocab_size
        + codes[starts + 1]
    )[0]
    repeated = starts[
        pd.Series(bigram_ids * vocab_size + codes[starts + 2])
        .duplicated(keep=False)
        .to_numpy()
    ]
    covered = np.zeros(len(codes), bool)
    covered[repeated] = covered[repeated + 1] = covered[repeated + 2] = True
    return row_sums(covered, words.bounds)


def _count_duplicate_lines(lines: Words) -> np.ndarray:
    has_word = np.asarray(pc.match_substring_regex(lines.vocabulary, NOT_WHITE_SPACE))
    is_duplicate = (
        pd.Series(parent_indices(lines.bounds) * len(has_word) + lines.codes)
        .duplicated()
        .to_numpy()
    )
    return row_sums(is_duplicate & has_word[lines.codes], lines.bounds)


def _measure_segment_compression(
    data: np.ndarray,
    bounds: np.ndarray,
    sizes: np.ndarray,
    segment_bytes: int,
    level: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's length and ratio, averaged over segments if it exceeds ``segment_bytes``."""
    segment_bounds, segment_sizes = _compressed_chunk_sizes(
        data, bounds, segment_bytes, level
    )
    n_segments = np.diff(segment_bounds)
    segment_lengths = np.clip(np.diff(bounds), 1, segment_bytes)
    mean_sizes = row_sums(segment_sizes, segment_bounds) / np.maximum(n_segments, 1)
    return (
        segment_lengths,
        np.where(n_segments > 0, mean_sizes, sizes) / segment_lengths,
    )


def _measure_chunk_compression(
    data: np.ndarray, bounds: np.ndarray, rules: QualityRules
) -> tuple[np.ndarray, ...]:
    """Return each text's chunk count, total compressed size, and counts below and above the band."""
    chunk_bounds, sizes = _compressed_chunk_sizes(
        data, bounds, rules.chunk_bytes, rules.level
    )
    is_low, is_high = rules.outside(rules.chunk_bytes, sizes)
    floors = _lower_bounds_at_lengths(rules.chunk_floors, np.diff(bounds))
    is_low |= sizes < rules.chunk_bytes * floors[parent_indices(chunk_bounds)]
    return np.diff(chunk_bounds), *(
        row_sums(values, chunk_bounds) for values in (sizes, is_low, is_high)
    )


def _compressed_chunk_sizes(
    data: np.ndarray, bounds: np.ndarray, chunk_bytes: int, level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into chunks and return per-text chunk offsets and each chunk's compressed size."""
    lengths = np.diff(bounds)
    n_chunks = np.where(lengths >= chunk_bytes, -(-lengths // chunk_bytes), 0)
    chunk_bounds = lengths_to_offsets(n_chunks)
    text_index = parent_indices(chunk_bounds)
    starts = np.minimum(
        bounds[text_index] + chunk_bytes * concat_ranges(0, n_chunks),
        bounds[text_index + 1] - chunk_bytes,
    )
    return chunk_bounds, _compressed_sizes(data, starts, starts + chunk_bytes, level)


def _compressed_sizes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, level: int
) -> np.ndarray:
    compress = zstandard.ZstdCompressor(level, write_content_size=False).compress
    view = memoryview(data)
    spans = zip(starts.tolist(), ends.tolist())
    return np.array([len(compress(view[start:end])) for start, end in spans], np.int64)
