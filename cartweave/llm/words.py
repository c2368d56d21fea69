"""Split a batch of texts into words or lines without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartweave.llm.arrays import from_bytes, parent_indices, row_sums, to_bytes

NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]"
LETTER_OR_DIGIT = r"[\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order; text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``.

    Word ``j`` is ``vocabulary[codes[j]]``, at code points ``starts[j]`` to ``ends[j]`` of its text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Characters:
    """The concatenated code points of a batch of texts."""

    def __init__(self, texts: pa.Array):
        self._bytes, byte_offsets = to_bytes(texts)
        self._points = np.frombuffer(
            self._bytes.tobytes().decode().encode("utf-32-le"), "<i4"
        )
        self._byte_at = np.flatnonzero(np.append((self._bytes & 0xC0) != 0x80, True))
        self._bounds = np.searchsorted(self._byte_at, byte_offsets)
        self._alphabet = np.union1d(np.arange(128), self._points[self._points > 127])

    def matching(self, character_class: str) -> np.ndarray:
        """Return a mask of the characters that match a regex character class."""
        alphabet = pa.array(map(chr, self._alphabet.tolist()), pa.string())
        lookup = np.zeros(self._alphabet[-1] + 1, bool)
        lookup[self._alphabet] = pc.match_substring_regex(alphabet, character_class)
        return lookup.take(self._points)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` in each text."""
        return row_sums(mask, self._bounds)

    def runs(self, mask: np.ndarray) -> Words:
        """Return the maximal runs of characters selected by ``mask`` within each text."""
        starts, ends = true_runs(mask, self._bounds)
        byte_offsets = self._byte_at[
            np.append(np.column_stack([starts, ends]), len(mask))
        ]
        words = from_bytes(self._bytes, byte_offsets).take(
            np.arange(0, 2 * len(starts), 2)
        )
        encoded = words.dictionary_encode()
        bounds = np.searchsorted(starts, self._bounds)
        text_start = self._bounds[parent_indices(bounds)]
        return Words(
            vocabulary=encoded.dictionary.cast(pa.large_string()),
            codes=np.asarray(encoded.indices, np.int64),
            bounds=bounds,
            starts=starts - text_start,
            ends=ends - text_start,
        )


def true_runs(
    mask: np.ndarray, row_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values, split at row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[row_offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def lowercase_words(texts: pa.Array) -> Words:
    """Split each text into lowercase alphanumeric words."""
    characters = Characters(texts)
    words = characters.runs(characters.matching(LETTER_OR_DIGIT))
    lowercased = pc.utf8_lower(words.vocabulary).dictionary_encode()
    codes = np.asarray(lowercased.indices, np.int64)[words.codes]
    return Words(lowercased.dictionary, codes, words.bounds, words.starts, words.ends)
