"""Tokenize documents, split them into sequence-sized pieces and hash them into bounded shards.

Both packers take these shards as input and pack each one independently.
"""

import math
import os
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions.kernels import Batches
from cartweave.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    from_bytes,
    parent_indices,
    concat_ranges,
    to_bytes,
)
from cartweave.llm.columns import doc_id, sanitized_text
from cartweave.operators.sharding import MAX_TASKS

SHARD_BYTES = 16 << 20

# A sequence id is the shard id shifted left by this many bits, plus the index within the shard.
SEQUENCE_BITS = 32

# Small splits are coalesced because the word cache hit rate rises as a task reads more text.
_TASK_BYTES = 128 << 20
_CHUNK_BYTES = 2 << 20
_MAX_CACHE_BYTES = 28 << 20
_WORDS_PER_CALL = 256
# Cannot occur inside a word, because words are split between a letter and a comma.
_SEPARATOR = "\x00a,"
# Fixed overhead per document, so that empty documents also count towards the shard size.
_DOCUMENT_BYTES = 64
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, doc_tokens bigint, ids binary, salt bigint"
)


@dataclass(frozen=True)
class Tokenizer:
    """A serialized ``tokenizers`` model and its end-of-document token id.

    Set ``by_word`` if the model always splits where a word meets whitespace or punctuation, as
    byte-level and word-end BPE models do. Each distinct word is then encoded once and cached.
    """

    definition: str
    end_id: int
    id_type: str
    by_word: bool

    @classmethod
    def load(cls, path: str, end_id: int, by_word: bool = False) -> "Tokenizer":
        """Load a model file. Its content ships with each task, so executors don't need the file."""
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(
            end_id, *tokenizers.Tokenizer.from_str(definition).get_vocab().values()
        )
        return cls(definition, end_id, "<u2" if max_id + 1 < 2**16 else "<u4", by_word)


@dataclass(frozen=True)
class Shard:
    """The pieces of one shard, sorted deterministically regardless of input order."""

    number: int
    pieces: pa.Table
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def gather(cls, batches: Batches, id_type: str) -> Iterator["Shard"]:
        """Yield the shards in a partition of :func:`tokenize_and_shard` output, one at a time."""
        shard_batches = (
            (shard_id.as_py(), batch.filter(pc.equal(batch["shard"], shard_id)))
            for batch in batches
            for shard_id in pc.unique(batch["shard"])
        )
        sort_keys = [
            (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
        ]
        for shard_id, group in groupby(shard_batches, key=itemgetter(0)):
            pieces = pa.Table.from_batches(batch for _, batch in group).sort_by(
                sort_keys
            )
            data, byte_offsets = to_bytes(pieces["ids"].combine_chunks())
            ids = data.view(id_type)
            yield cls(shard_id, pieces, ids, byte_offsets // ids.itemsize)

    def column(self, name: str, row_indices: np.ndarray) -> pa.Array:
        """Return a column's values for the pieces at the given row indices."""
        return self.pieces[name].take(row_indices).combine_chunks()

    def ids_at(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Concatenate the given ranges of the shard's token ids."""
        ranges = zip(starts.tolist(), (starts + lengths).tolist())
        return np.concatenate([self.ids[start:end] for start, end in ranges])


def tokenize_and_shard(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Tokenize documents into sharded pieces of at most ``capacity`` ids, including the end id.

    Shards hold about ``shard_bytes`` of text each, so their number grows with the corpus. Each
    piece is hashed separately, which avoids skew from long documents, duplicate texts and duplicate
    rows. Shard assignment can depend on input partitioning only for rows with the same id and text.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    texts = docs.select(doc_id(), sanitized_text().alias("text"))
    total_bytes = (
        texts.agg(
            F.sum(F.octet_length("text").cast("bigint") + _DOCUMENT_BYTES)
        ).first()[0]
        or 1
    )
    num_shards = math.ceil(total_bytes / shard_bytes)
    num_tasks = max(
        docs.sparkSession.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES
    )
    pieces = texts.coalesce(num_tasks).mapInArrow(
        partial(_tokenize_and_split, tokenizer, capacity), _PIECES_SCHEMA
    )
    shard_id = F.pmod(F.xxhash64("doc_id", "start", "salt"), F.lit(num_shards)).cast(
        "int"
    )
    sharded = pieces.withColumn("shard", shard_id).drop("salt")
    sharded = sharded.repartitionById(min(num_shards, MAX_TASKS), F.col("shard"))
    return sharded if num_shards <= MAX_TASKS else sharded.sortWithinPartitions("shard")


def map_shards(
    pieces: DataFrame,
    tokenizer: Tokenizer,
    pack_fn: Callable[[Shard], Batches],
    schema: str,
) -> DataFrame:
    """Apply ``pack_fn`` to each shard from :func:`tokenize_and_shard` and return its rows."""
    id_type = tokenizer.id_type

    def pack_partition(batches: Batches) -> Batches:
        for shard in Shard.gather(batches, id_type):
            yield from pack_fn(shard)

    return pieces.mapInArrow(pack_partition, schema)


def _tokenize_and_split(
    tokenizer: Tokenizer, capacity: int, batches: Batches
) -> Batches:
    encoder = _CachingEncoder(tokenizer)
    occurrences = Counter()
    for batch in batches:
        for chunk in bounded_slices(to_bytes(batch["text"])[1], _CHUNK_BYTES):
            doc_ids = batch["doc_id"][chunk]
            ids, doc_offsets = encoder.encode(batch["text"][chunk])
            # Duplicate rows get successive salts, regardless of input order.
            salts = np.empty(len(doc_ids), np.int64)
            for row, key in enumerate(doc_ids.to_pylist()):
                checksum = zlib.crc32(ids[doc_offsets[row] : doc_offsets[row + 1]])
                occurrences[key, checksum] += 1
                salts[row] = occurrences[key, checksum] << 32 | checksum

            piece_counts = -(-np.diff(doc_offsets) // capacity)
            doc_indices = parent_indices(lengths_to_offsets(piece_counts))
            starts = capacity * concat_ranges(0, piece_counts)
            piece_offsets = np.append(doc_offsets[doc_indices] + starts, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "start": starts,
                    "doc_tokens": np.diff(doc_offsets)[doc_indices],
                    "ids": from_bytes(ids, piece_offsets).cast(pa.binary()),
                    "salt": salts[doc_indices],
                }
            )


class _CachingEncoder:
    """A per-task tokenizer with a size-limited cache of encoded words."""

    def __init__(self, tokenizer: Tokenizer):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._settings = tokenizer
        self._model = tokenizers.Tokenizer.from_str(tokenizer.definition)
        self._model.no_truncation()
        self._model.no_padding()
        if tokenizer.by_word:
            self._model.add_tokens(
                [tokenizers.AddedToken(_SEPARATOR, normalized=False)]
            )
        self._words = self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, appending the end id to each text."""
        if self._settings.by_word:
            data, text_offsets = to_bytes(texts)
            word_offsets = _find_word_boundaries(data, text_offsets)
            id_bytes, byte_offsets = to_bytes(
                self._recall(from_bytes(data, word_offsets))
            )
            ids = id_bytes.view(self._settings.id_type)
            offsets = (
                byte_offsets[np.searchsorted(word_offsets, text_offsets)]
                // ids.itemsize
            )
        else:
            rows = [self._ids_of(text) for text in texts.to_pylist()]
            ids = np.concatenate(rows)
            offsets = lengths_to_offsets([len(row) for row in rows])
        return np.insert(ids, offsets[1:], self._settings.end_id), offsets + np.arange(
            len(offsets)
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up each word's token ids as raw bytes, encoding any cache misses first."""
        if self._words.nbytes + self._word_ids.nbytes > _MAX_CACHE_BYTES:
            self._words = self._word_ids = pa.array([], pa.binary())
        dict_encoded = words.dictionary_encode()
        vocabulary = dict_encoded.dictionary.cast(pa.binary())
        # Build the hash table on this chunk's vocabulary, which is much smaller than the cache.
        vocab_indices = pc.index_in(self._words, vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices.drop_null()] = pc.indices_nonzero(
            vocab_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(vocabulary.take(misses))
        return (
            self._word_ids.take(cache_indices)
            .cast(pa.large_binary())
            .take(dict_encoded.indices)
        )

    def _learn(self, words: pa.Array) -> None:
        """Encode words in separator-delimited batches and cache their token ids."""
        id_arrays = [self._word_ids]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].cast(pa.string())
            ids = self._ids_of(
                _SEPARATOR.join(batch.to_numpy(zero_copy_only=False)) + _SEPARATOR
            )
            ends = np.flatnonzero(ids == self._model.token_to_id(_SEPARATOR))
            offsets = np.append(0, ends - np.arange(len(batch)))
            id_arrays.append(
                from_bytes(np.delete(ids, ends), offsets).cast(pa.binary())
            )
        self._words = pa.concat_arrays([self._words, words])
        self._word_ids = pa.concat_arrays(id_arrays)
        # Arrow's memory pool would otherwise retain the old buffers in a reused Python worker.
        pa.default_memory_pool().release_unused()

    def _ids_of(self, text: str) -> np.ndarray:
        encoding = self._model.encode_batch_fast([text], add_special_tokens=False)[0]
        return np.array(encoding.ids, self._settings.id_type)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find text boundaries, whitespace after a visible character, and punctuation after a letter.

    Only common characters are recognised. A missed boundary only results in a longer word.
    """
    prev_byte, next_byte = data[:-1], data[1:]
    is_visible = (prev_byte > 0x20) & (prev_byte < 0x7F)
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_letter = (prev_byte | 0x20 >= ord("a")) & (prev_byte | 0x20 <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter & (
        (next_byte == ord(".")) | (next_byte == ord(",")) | (next_byte == ord("!"))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
