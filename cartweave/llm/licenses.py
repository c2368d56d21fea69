"""License detection: winnowed fingerprints generate candidates, and banded alignment scores them.

Texts and templates are compared as lowercase words, ignoring punctuation and layout. Winnowing
(Schleimer, Wilkerson and Aiken, 2003) guarantees a common fingerprint wherever they share
``NGRAM_SIZE + WINDOW_SIZE - 1`` consecutive bytes of letters and digits. Variants of a short notice
may overlap by less than that, so notice candidates are found by license name instead.
"""

from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from cartweave.llm.arrays import concat_ranges, to_bytes
from cartweave.llm.columns import map_text
from cartweave.llm.words import Words, lowercase_words

NGRAM_SIZE = 10
WINDOW_SIZE = 8
MAX_TEMPLATE_BYTES = 16 << 20

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "template": pa.int32(),
            "start": pa.int64(),
            "end": pa.int64(),
            "matched_words": pa.int32(),
            "coverage": pa.float64(),
        }
    )
)
_FILTER_SIZE = 1 << 20
_MATCH, _MISMATCH, _GAP = 2, -1, -1
# Words that precede the license name in a notice, and words that precede its version number.
_LEAD_IN_WORDS = frozenset(
    "a an available distributed licensed of released terms the under".split()
)
_VERSION_WORDS = ("version", "v")


class Alignment(NamedTuple):
    """A local alignment's score, matched word count and ``[first, after)`` word span in the text."""

    score: int
    matched: int
    first: int
    after: int


class TemplateIndex:
    """An inverted index from fingerprints to their positions in ``(license, text)`` templates.

    A match must cover at least ``min_coverage`` of its template's words, and no fewer than
    ``min_words``. A template of at most ``min_words`` words is treated as a notice, where a single
    different word can indicate another license. Its license name must therefore match
    contiguously. The name is everything after a lead-in such as "licensed under the", ignoring
    "version". The remaining words only contribute to coverage.

    An alignment may deviate from its candidate's diagonal by up to ``band`` words. The index is
    sent to every task, so templates totalling more than ``MAX_TEMPLATE_BYTES`` raise
    ``ValueError``. So does any template that is too short to fingerprint.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        min_coverage: float = 0.5,
        min_words: int = 12,
        band: int = 16,
    ):
        self.names = [name for name, _ in templates]
        self.band = band
        texts = pa.array([text for _, text in templates], pa.large_string())
        if texts.nbytes > MAX_TEMPLATE_BYTES:
            raise ValueError(f"the templates take more than {MAX_TEMPLATE_BYTES} bytes")
        self.words = _normalised_words(texts)
        self.lengths = np.diff(self.words.bounds)
        is_notice = self.lengths <= min_words
        self.needed = np.maximum(
            min_coverage * self.lengths, np.where(is_notice, 1, min_words)
        )

        hashes, positions, template_idx = winnow(self.words)
        counts = np.bincount(template_idx, minlength=len(templates))
        if not counts.all():
            raise ValueError(f"template {templates[counts.argmin()]} is too short")
        hashes, positions, template_idx = (
            values[~is_notice[template_idx]]
            for values in (hashes, positions, template_idx)
        )
        # A template that must match in full requires all its fingerprints. Otherwise the threshold
        # is low, because scattered edits invalidate far more fingerprints than words.
        self.min_votes = np.where(
            self.needed < self.lengths, counts * min_coverage / 10, counts
        )
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.templates = template_idx[order]
        self.offsets = (positions - self.words.bounds[template_idx])[order]
        self.may_occur = np.zeros(_FILTER_SIZE, bool)
        self.may_occur[hashes % _FILTER_SIZE] = True

        self.notices: dict[tuple[int, ...], list[tuple[int, int]]] = {}
        for notice_idx in np.flatnonzero(is_notice).tolist():
            name, offset = self._name_in(notice_idx)
            self.notices.setdefault(name, []).append((notice_idx, offset))

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return each text's matches in position order, resolving overlaps by alignment score."""
        words = _normalised_words(texts)
        scored_matches = []
        code_map = np.asarray(
            pc.index_in(words.vocabulary, self.words.vocabulary).fill_null(-1)
        )
        for text_idx, template_idx, diagonal in chain(
            self._candidates(words), self._named(words, code_map)
        ):
            template_codes = self.words.codes[
                slice(*self.words.bounds[template_idx : template_idx + 2])
            ]
            band = self._band_for(template_idx)
            positions = np.arange(
                diagonal - band, diagonal + len(template_codes) + band
            )
            in_bounds = (positions >= words.bounds[text_idx]) & (
                positions < words.bounds[text_idx + 1]
            )
            best = align(
                template_codes,
                np.where(
                    in_bounds, code_map[words.codes.take(positions, mode="clip")], -1
                ),
            )
            if best.matched >= self.needed[template_idx]:
                sort_key = (-best.score, len(template_codes), template_idx)
                scored_matches.append(
                    (
                        *sort_key,
                        text_idx,
                        positions[best.first],
                        positions[best.after - 1],
                        best.matched,
                    )
                )

        is_covered = np.zeros(len(words.codes), bool)
        matches_by_text = [{} for _ in range(len(texts))]
        for _, length, template_idx, text_idx, first, last, matched in sorted(
            scored_matches
        ):
            if not is_covered[first : last + 1].any():
                is_covered[first : last + 1] = True
                name, span = self.names[template_idx], (
                    words.starts[first],
                    words.ends[last],
                )
                matches_by_text[text_idx][span] = (
                    name,
                    template_idx,
                    *span,
                    matched,
                    matched / length,
                )
        return pa.array(
            [
                [by_span[span] for span in sorted(by_span)]
                for by_span in matches_by_text
            ],
            _MATCHES_TYPE,
        )

    def _band_for(self, template_idx: int | np.ndarray) -> np.ndarray:
        return np.minimum(self.band, self.lengths[template_idx] // 3)

    def _name_in(self, notice_idx: int) -> tuple[tuple[int, ...], int]:
        """Return the word codes and word offset of the license name in a notice."""
        codes = self.words.codes[slice(*self.words.bounds[notice_idx : notice_idx + 2])]
        words = self.words.vocabulary.take(codes).to_pylist()
        positions = [i for i, word in enumerate(words) if word not in _VERSION_WORDS]
        offset = next((i for i in positions if words[i] not in _LEAD_IN_WORDS), 0)
        return tuple(int(codes[i]) for i in positions if i >= offset), offset

    def _named(
        self, words: Words, code_map: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(text_idx, template_idx, diagonal)`` wherever a notice's license name occurs."""
        is_version = np.asarray(pc.is_in(words.vocabulary, pa.array(_VERSION_WORDS)))
        is_name_start = np.isin(
            code_map, [code for name in self.notices for code in name[:1]]
        )
        positions = np.flatnonzero(~is_version[words.codes])
        codes = words.codes[positions]
        offsets = np.searchsorted(positions, words.bounds)
        starts = np.flatnonzero(is_name_start[codes])
        name_lengths = sorted(set(map(len, self.notices)))
        for start, text_idx in zip(
            starts, np.searchsorted(offsets, starts, "right") - 1
        ):
            lookahead = tuple(
                code_map[
                    codes[start : min(start + name_lengths[-1], offsets[text_idx + 1])]
                ].tolist()
            )
            for name in {lookahead[:length] for length in name_lengths}:
                for notice_idx, offset in self.notices.get(name, ()):
                    yield int(text_idx), notice_idx, int(positions[start]) - offset

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield ``(text_idx, template_idx, diagonal)`` for starts with enough fingerprint votes."""
        hashes, positions, text_idx = winnow(words, self.may_occur)
        posting_starts = np.searchsorted(self.hashes, hashes)
        counts = np.searchsorted(self.hashes, hashes, "right") - posting_starts
        postings = concat_ranges(posting_starts, counts)
        text_idx = np.repeat(text_idx, counts)
        template_idx = self.templates[postings]
        diagonal = np.repeat(positions, counts) - self.offsets[postings]

        # Encode (template, text, diagonal) as one integer key, with a margin that keeps different
        # texts and templates more than a band apart.
        margin = self.lengths.max(initial=0) + 2 * self.band
        keys = (
            template_idx * (len(words.codes) + margin * len(words.bounds))
            + margin * text_idx
            + diagonal
        )
        keys, first_idx, votes = np.unique(keys, return_index=True, return_counts=True)
        text_idx = text_idx[first_idx]
        template_idx = template_idx[first_idx]
        diagonal = diagonal[first_idx]
        low = np.searchsorted(keys, keys - self._band_for(template_idx))
        high = np.searchsorted(keys, keys + self._band_for(template_idx), "right")
        cumulative_votes = np.append(0, np.cumsum(votes))
        band_votes = cumulative_votes[high] - cumulative_votes[low]

        is_candidate = band_votes >= self.min_votes[template_idx]
        for i in np.lexsort((-votes, -band_votes, ~is_candidate))[
            : is_candidate.sum()
        ].tolist():
            if is_candidate[i]:
                is_candidate[low[i] : high[i]] = False
                yield int(text_idx[i]), int(template_idx[i]), int(diagonal[i])


def detect_licenses(docs: DataFrame, index: TemplateIndex) -> DataFrame:
    """Add ``license_matches``: each match's license, template, span, matched words and coverage.

    Spans are in code points, end exclusive; coverage is the fraction of the template's words that
    matched. Ties between overlapping matches go to the shorter template, then the earlier one.
    Texts are never truncated, and null or empty texts have no matches.

    Rows are processed independently, so duplicates get identical results and empty input produces
    empty output. An existing ``license_matches`` column is replaced; all others pass through
    unchanged, including nulls.
    """
    return docs.withColumn(
        "license_matches", map_text(index.matches, from_arrow_type(_MATCHES_TYPE))
    )


def _normalised_words(texts: pa.Array) -> Words:
    """Split into lowercase words, mapping "licence" to "license" and versions like "v2" to "2"."""
    words = lowercase_words(texts)
    normalised = pc.replace_substring_regex(words.vocabulary, r"^v([0-9]+)$", r"\1")
    normalised = pc.replace_substring(
        normalised, "licence", "license"
    ).dictionary_encode()
    codes = np.asarray(normalised.indices, np.int64)[words.codes]
    return Words(normalised.dictionary, codes, words.bounds, words.starts, words.ends)


def winnow(
    words: Words, hash_filter: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the hash, word position and text index of each fingerprint.

    A fingerprint is the n-gram with the minimum hash in a window, taking the rightmost on ties.
    ``hash_filter`` is an optional mask of the fingerprints to keep, indexed by hash modulo its
    length.
    """
    data, word_offsets = to_bytes(words.vocabulary.take(words.codes))
    num_ngrams = max(0, len(data) - NGRAM_SIZE + 1)
    hashes = np.zeros(num_ngrams, np.uint32)
    for offset in range(NGRAM_SIZE):
        hashes += data[offset : offset + num_ngrams]
        hashes *= np.uint32(0x9E3779B1)
    starts = (
        np.arange(num_ngrams)
        if hash_filter is None
        else np.flatnonzero(hash_filter.take(hashes % len(hash_filter)))
    )

    # Select an n-gram if it is the minimum over a surrounding span of at least one full window.
    text_offsets = word_offsets[words.bounds]
    text_idx = np.searchsorted(text_offsets, starts, "right") - 1
    first = text_offsets[text_idx]
    last = text_offsets[text_idx + 1] - NGRAM_SIZE
    span = np.ones(len(starts), int)
    extends_left = starts <= last
    extends_right = starts <= last
    for step in range(1, WINDOW_SIZE):
        extends_left &= (starts - step >= first) & (
            hashes.take(starts - step, mode="clip") >= hashes[starts]
        )
        extends_right &= (starts + step <= last) & (
            hashes.take(starts + step, mode="clip") > hashes[starts]
        )
        span = span + extends_left + extends_right
    starts = starts[span >= WINDOW_SIZE]
    text_idx = text_idx[span >= WINDOW_SIZE]
    return hashes[starts], np.searchsorted(word_offsets, starts, "right") - 1, text_idx


def align(template: np.ndarray, text: np.ndarray) -> Alignment:
    """Return the best banded local alignment (Smith and Waterman, 1981).

    For a band of ``width`` diagonals, ``text`` must be ``width - 1`` words longer than
    ``template``. Template word ``i`` can only align with text words ``i`` to ``i + width - 1``.
    """
    width = len(text) - len(template) + 1
    is_match = (
        np.lib.stride_tricks.sliding_window_view(text, width) == template[:, None]
    )
    match_scores = np.where(is_match, _MATCH, _MISMATCH)
    gap_penalties = _GAP * np.arange(width)
    scores = np.zeros((len(template) + 1, width + 1), int)
    for prev_row, row, match_score in zip(scores, scores[1:], match_scores):
        from_prev_row = np.maximum(
            np.maximum(prev_row[:-1] + match_score, prev_row[1:] + _GAP), 0
        )
        row[:-1] = np.maximum.accumulate(from_prev_row - gap_penalties) + gap_penalties

    row, col = divmod(int(scores.argmax()), width + 1)
    best_score = int(scores[row, col])
    end = row + col
    matched = 0
    while scores[row, col]:
        if scores[row, col] == scores[row - 1, col] + match_scores[row - 1, col]:
            row, matched = row - 1, matched + int(is_match[row - 1, col])
        elif scores[row, col] == scores[row - 1, col + 1] + _GAP:
            row, col = row - 1, col + 1
        else:
            col -= 1
    return Alignment(best_score, matched, row + col, end)
