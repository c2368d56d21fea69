"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A suffix automaton greedily parses a text, left to right, into the longest phrases that occur in a
language's training text. The predicted language is the one that needs the fewest phrases, adjusted
for the size of its training text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartweave.llm import transitions
from cartweave.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_struct_array,
    to_bytes,
)
from cartweave.llm.columns import map_text, sanitized_text, with_struct_fields
from cartweave.llm.sampling import sample_per_label
from cartweave.sources.tables import create_local_dataframe
from cartweave.workspace import materialize

UNDETERMINED = "und"

# Force a phrase boundary at this byte interval, identically for every language, so that the
# resulting segments can be parsed in one vectorized pass.
SEGMENT_BYTES = 2048

_PASSAGE_CHARACTERS = 256
_CHUNK_BYTES = 8 << 20
_AUTOMATON_SCHEMA = "language string, example_bytes bigint, root bigint, table binary"


@dataclass(frozen=True)
class SuffixAutomaton:
    """Recognises the substrings of one language's training text."""

    example_bytes: int
    root: int
    table: np.ndarray

    @classmethod
    def build(cls, text: bytes) -> "SuffixAutomaton":
        """Build the minimal suffix automaton of ``text`` in linear time (Blumer et al., 1985)."""
        edges = [{}]
        suffix_link = [-1]
        depth = [0]
        last = 0
        for byte in text:
            state, last = last, len(edges)
            edges.append({})
            suffix_link.append(0)
            depth.append(depth[state] + 1)
            while state >= 0 and byte not in edges[state]:
                edges[state][byte] = last
                state = suffix_link[state]
            if state < 0:
                continue
            suffix_link[last] = target = edges[state][byte]
            if depth[target] > depth[state] + 1:
                clone = len(edges)
                edges.append(dict(edges[target]))
                suffix_link.append(suffix_link[target])
                depth.append(depth[state] + 1)
                suffix_link[last] = suffix_link[target] = clone
                while state >= 0 and edges[state].get(byte) == target:
                    edges[state][byte] = clone
                    state = suffix_link[state]
        table, state_ids = transitions.pack_transitions(edges)
        return cls(len(text), int(state_ids[0]), table)

    def count_phrases(self, byte_columns: list[np.ndarray]) -> np.ndarray:
        """Count the phrases in each segment.

        ``byte_columns[i]`` holds byte ``i`` of every segment that has one, longest segment first.
        A byte not seen in the training text counts as a separate phrase.
        """
        has_root_edge, root_targets = transitions.step(
            self.table, self.root, np.arange(256)
        )
        # No table row starts at 0, so it acts as a dead state after an unseen byte.
        restart_states = np.where(has_root_edge, root_targets, 0)
        states, phrase_counts = np.zeros((2, len(byte_columns[0])), np.int64)
        for column in byte_columns:
            has_edge, targets = transitions.step(
                self.table, states[: len(column)], column
            )
            states = np.where(has_edge, targets, restart_states.take(column))
            phrase_counts[: len(column)] += ~has_edge
        return phrase_counts

    @property
    def bits_per_phrase(self) -> float:
        """Bits to encode a phrase: its offset in the training text plus one byte for its length."""
        return float(np.log2(self.example_bytes) + 8)


@dataclass(frozen=True)
class LanguageModel:
    """One suffix automaton per language, sorted by language name."""

    automata: dict[str, SuffixAutomaton]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by :meth:`save`."""
        return _collect_language_model(
            spark.read.schema(_AUTOMATON_SCHEMA).parquet(path)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory for reuse on unlabelled corpora."""
        rows = [
            (
                language,
                automaton.example_bytes,
                automaton.root,
                automaton.table.tobytes(),
            )
            for language, automaton in self.automata.items()
        ]
        create_local_dataframe(spark, rows, _AUTOMATON_SCHEMA).write.parquet(path)

    def phrases(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return phrase counts by language and text, and each text's normalised byte length."""
        data, offsets = normalise_text(texts)
        segment_counts = -(-np.diff(offsets) // SEGMENT_BYTES)
        text_idx = parent_indices(lengths_to_offsets(segment_counts))
        starts = offsets[text_idx] + SEGMENT_BYTES * concat_ranges(0, segment_counts)
        lengths = np.minimum(SEGMENT_BYTES, offsets[text_idx + 1] - starts)
        order = np.argsort(-lengths)
        text_idx, starts = text_idx[order], starts[order]
        active_counts = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=1))
        )
        byte_columns = [
            data.take(starts[:count] + position)
            for position, count in enumerate(active_counts)
        ]
        phrase_counts = [
            np.bincount(text_idx, automaton.count_phrases(byte_columns), len(texts))
            for automaton in self.automata.values()
        ]
        return np.reshape(phrase_counts, (len(self.automata), len(texts))), np.diff(
            offsets
        )

    def classify(self, texts: pa.Array) -> pa.Array:
        """Return the predicted language, confidence score and mean phrase length of each text."""
        is_classifiable = np.asarray(pc.match_substring_regex(texts, r"\p{L}")) & bool(
            self.automata
        )
        language_idx = np.full(len(texts), len(self.automata))
        score, match_length = np.zeros((2, len(texts)))
        if is_classifiable.any():
            phrase_counts, sizes = self.phrases(texts.filter(is_classifiable))
            bits = phrase_counts * [
                [automaton.bits_per_phrase] for automaton in self.automata.values()
            ]
            language_idx[is_classifiable] = best = bits.argmin(axis=0)
            score[is_classifiable] = 1 / np.exp2(
                (bits.min(axis=0) - bits) / np.sqrt(sizes)
            ).sum(axis=0)
            match_length[is_classifiable] = (
                sizes / phrase_counts[best, np.arange(len(best))]
            )
        labels = pa.array([*self.automata, UNDETERMINED])
        return to_struct_array(
            lang_pred=labels.take(language_idx), score=score, match_length=match_length
        )


def fit(
    labelled_docs: DataFrame, max_passages: int = 500, max_languages: int = 200
) -> LanguageModel:
    """Fit a model on the ``lang`` and ``text`` columns, building one automaton per task.

    Each language is trained on at most ``max_passages`` distinct 256-character passages, sampled
    by hash from anywhere in at most ``max_passages`` texts. Rows with a null language or no
    letters are ignored. Exceeding ``max_languages`` raises an error, because every task holds
    about 3 MB per language.
    """
    training_df = labelled_docs.filter(
        F.col("lang").isNotNull() & sanitized_text().rlike(r"\p{L}")
    )
    training_df = training_df.select(
        F.col("lang").cast("string").alias("label"), sanitized_text().alias("text")
    )
    training_df = training_df.withColumn("digest", F.xxhash64("text"))
    digests = materialize(training_df.select("label", "digest").distinct())
    sampled_digests = sample_per_label(digests, "digest", max_passages, max_languages)

    sampled_texts = training_df.join(
        F.broadcast(sampled_digests), ["label", "digest"], "left_semi"
    )
    passages_col = F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{_PASSAGE_CHARACTERS}}}+"), 0
    )
    passages = materialize(
        sampled_texts.select("label", F.explode(passages_col).alias("text")).distinct()
    )
    sampled_passages = sample_per_label(passages, "text", max_passages, max_languages)
    by_language = sampled_passages.repartitionByRange(max_languages, "label")
    return _collect_language_model(
        by_language.groupBy("label").applyInArrow(_learn, _AUTOMATON_SCHEMA)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``match_length`` (bytes per phrase) to every row.

    ``score`` is the predicted language's softmax probability over the code lengths: near 1 for a
    wide margin, and 1/n for an n-way tie, which resolves to the first language by name. Texts are
    never truncated. Null texts and texts with no letters get ``und`` with score 0, as do all texts
    if the model has no languages.

    Rows are processed independently, so duplicates get identical results and empty input produces
    empty output. Existing columns with the output names are replaced; all others pass through
    unchanged, including nulls.
    """
    return_type = "lang_pred string, score double, match_length double"
    return with_struct_fields(
        docs, map_text(model.classify, return_type, chunk_bytes=_CHUNK_BYTES)
    )


def normalise_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase UTF-8 bytes and offsets, collapsing ASCII non-letter runs to one space."""
    data, offsets = to_bytes(pc.utf8_lower(texts))
    in_word = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    keep_mask = np.append(in_word, True)
    keep_mask[1:] |= in_word
    keep_mask[offsets] = True
    normalised = np.where(in_word, data, np.uint8(ord(" ")))
    return normalised[keep_mask[:-1]], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


def _collect_language_model(automata_df: DataFrame) -> LanguageModel:
    return LanguageModel(
        {
            language: SuffixAutomaton(
                example_bytes, root, np.frombuffer(table, np.int64)
            )
            for language, example_bytes, root, table in sorted(automata_df.collect())
        }
    )


def _learn(passages: pa.Table) -> pa.Table:
    training_bytes, _ = normalise_text(
        passages.sort_by("rank")["text"].combine_chunks()
    )
    automaton = SuffixAutomaton.build(training_bytes.tobytes())
    return pa.table(
        {
            "language": passages["label"][:1],
            "example_bytes": [automaton.example_bytes],
            "root": [automaton.root],
            "table": [automaton.table.tobytes()],
        }
    )
