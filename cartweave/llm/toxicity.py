"""Detect toxic spans and score documents with a linear-chain conditional random field (CRF).

The CRF is trained on token-level tags. These come from annotated spans where available, and are
otherwise inferred from the words that distinguish toxic documents from clean ones.
"""

import warnings
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartweave.llm import crf
from cartweave.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    parent_indices,
    row_sums,
    to_struct_array,
)
from cartweave.llm.columns import doc_id, map_text, sanitized_text, with_struct_fields
from cartweave.llm.sampling import sample_per_label
from cartweave.llm.words import Words, lowercase_words, true_runs
from cartweave.operators.ordering import top_k_per_group
from cartweave.sources.tables import create_local_dataframe

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_PREDICTION_SCHEMA = (
    "score double, predicted int, "
    "toxic_spans array<struct<start: bigint, end: bigint, probability: double>>"
)
_MODEL_SCHEMA = (
    "features array<array<string>>, weights array<double>, scale array<double>"
)

# A token's features are its word, its prefixes of these lengths, and the adjacent words.
_PREFIX_LENGTHS = (8, 7, 6, 5, 4, 3)
_UNSEEN, _BIAS, _TRANSITION, _FIRST_FEATURE = range(4)

# Calibration prior: a single token with probability 0.5 gives a document score of about 0.5.
_DEFAULT_SCALE = np.array([2 * np.log(4), 2.0])
_LABEL_NOISE_RATE = 0.02


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling limits and hyperparameters for training the CRF.

    The sample has at most ``max_texts`` texts and ``max_bytes`` bytes per label. A word or prefix
    is used for tagging if it is ``min_lift`` times as frequent in toxic texts as in clean ones,
    with a log-likelihood ratio of at least ``min_evidence``. ``penalty`` is the L2 coefficient.
    """

    max_texts: int = 1000
    max_bytes: int = 6_000_000
    min_lift: float = 8.0
    min_evidence: float = 10.0
    penalty: float = 0.2
    iterations: int = 30


@dataclass(frozen=True)
class ToxicityModel:
    """A trained CRF: the vocabulary of each feature type, the weights and the score calibration.

    A document's raw score is the sum of its squared marginals, which emphasises confident tokens
    and suppresses the small probabilities that add up in long texts. ``scale`` holds the intercept
    and slope of a logistic calibration on the log of that sum.
    """

    features: list[pa.Array]
    weights: np.ndarray
    scale: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by :meth:`save`."""
        features, weights, scale = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        )
        vocabularies = [pa.array(values, pa.large_string()) for values in features]
        return cls(vocabularies, np.array(weights), np.array(scale))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory, to score later corpora consistently."""
        vocabularies = [values.to_pylist() for values in self.features]
        row = vocabularies, self.weights.tolist(), self.scale.tolist()
        create_local_dataframe(spark, [row], _MODEL_SCHEMA).write.parquet(path)

    def marginals(self, words: Words) -> np.ndarray:
        """Return each token's probability of being in a toxic span."""
        logits = _DesignMatrix(self.features, words).logits(self.weights)
        return crf.forward_backward(
            logits, words.bounds, self.weights[_TRANSITION]
        ).marginals

    def classify(self, texts: pa.Array) -> pa.Array:
        """Return the score, predicted label and toxic spans of each text."""
        words = lowercase_words(texts)
        marginals = self.marginals(words)
        scores = _logistic(_document_features(marginals, words.bounds) @ self.scale)
        scores[np.diff(words.bounds) == 0] = 0.0

        is_toxic = marginals >= 0.5
        starts, ends = true_runs(is_toxic, words.bounds)
        means = row_sums(
            marginals[is_toxic], lengths_to_offsets(ends - starts), float
        ) / (ends - starts)
        spans = to_struct_array(
            start=words.starts[starts], end=words.ends[ends - 1], probability=means
        )
        return to_struct_array(
            score=scores,
            predicted=(scores >= 0.5).astype(np.int32),
            toxic_spans=to_list_array(spans, np.searchsorted(starts, words.bounds)),
        )


def fit(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train the CRF on a bounded sample of the documents labelled in ``labels (doc_id, toxic)``.

    An optional ``labelled_spans`` column in ``labels`` lists toxic ``(start, end)`` code point
    ranges. A document with several labels is toxic if any is 1. Labels other than 0 and 1, null
    ids and empty texts are ignored, and texts are deduplicated. If no token is tagged toxic, the
    model predicts everything as clean, with a warning if any text was labelled toxic.
    """
    sample = _sample_training_texts(docs, labels, settings).toArrow().sort_by("draw")
    words = lowercase_words(sample["text"].combine_chunks())
    is_toxic = sample["label"].to_numpy() == 1
    tags = _tags_from_labels(words, is_toxic, settings)
    _apply_spans(tags, words, sample["spans"].to_pylist())
    if is_toxic.any() and not tags.any():
        warnings.warn(
            "no word sets the toxic texts apart; all will count as clean", stacklevel=2
        )
    model = _fit_crf(words, tags, settings)
    if not tags.any() or is_toxic.all():
        return model
    return replace(
        model,
        scale=_fit_calibration(
            _document_features(model.marginals(words), words.bounds), is_toxic
        ),
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and ``toxic_spans`` to every row.

    A span is a run of tokens with marginals >= 0.5, given as its code point range (end exclusive)
    and mean marginal. Texts are never truncated; null texts and texts without words score 0. Rows
    are scored independently, so duplicates get identical results and empty input gives empty
    output. Columns with the added names are replaced; all others pass through, nulls included.
    """
    return with_struct_fields(docs, map_text(model.classify, _PREDICTION_SCHEMA))


def remove_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that :func:`score` predicts as clean, with their columns unchanged."""
    return docs.where(map_text(model.classify, _PREDICTION_SCHEMA)["predicted"] == 0)


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Sample whole texts by hash, dropping the longest when a label exceeds its byte limit."""
    label = F.col("toxic").cast("int")
    spans = (
        F.col("labelled_spans") if "labelled_spans" in labels.columns else F.lit(None)
    )
    labels = labels.where(label.isin(0, 1)).groupBy(doc_id())
    labels = labels.agg(
        F.max(label).alias("label"), F.max(spans.cast(_SPANS_SCHEMA)).alias("spans")
    )
    sampled_labels = sample_per_label(
        labels, "doc_id", settings.max_texts, max_labels=2
    )
    # Broadcast the sample (at most 2 * ``max_texts`` rows) to avoid shuffling the documents.
    texts = docs.select(doc_id(), sanitized_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = texts.groupBy("label", "text").agg(F.max("spans").alias("spans"))
    text_bytes = F.octet_length("text")
    sample_hash = F.xxhash64("text", "label")
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("label").orderBy(text_bytes, sample_hash)
    )
    # Reapply the limit, because one doc_id can match many texts.
    limited = top_k_per_group(
        deduplicated, ["label"], [sample_hash], settings.max_texts
    )
    with_totals = limited.withColumns({"taken": cumulative_bytes, "draw": sample_hash})
    return with_totals.where(F.col("taken").between(1, settings.max_bytes))


class _DesignMatrix:
    """Sparse token features. Word and prefix features are looked up once per distinct word."""

    def __init__(self, features: list[pa.Array], words: Words):
        offsets = _FIRST_FEATURE + lengths_to_offsets(
            [len(vocabulary) for vocabulary in features]
        )
        forms = [
            *_word_and_prefix_forms(words.vocabulary),
            words.vocabulary,
            words.vocabulary,
        ]
        *word_features, prev_lookup, next_lookup = (
            np.asarray(pc.add(pc.index_in(form, vocabulary), offset).fill_null(_UNSEEN))
            for form, vocabulary, offset in zip(forms, features, offsets)
        )
        prev_features = np.append(_UNSEEN, prev_lookup[words.codes])
        next_features = np.append(next_lookup[words.codes], _UNSEEN)
        prev_features[words.bounds] = next_features[words.bounds] = _UNSEEN
        self._codes = words.codes
        self._own = word_features
        self._beside = (prev_features[:-1], next_features[1:])
        self.size = int(offsets[-1])

    def logits(self, weights: np.ndarray) -> np.ndarray:
        word_logits = weights[_BIAS] + sum(weights[indices] for indices in self._own)
        return (
            word_logits[self._codes]
            + weights[self._beside[0]]
            + weights[self._beside[1]]
        )

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        word_errors = np.bincount(self._codes, errors, len(self._own[0]))
        gradient = np.zeros(self.size)
        for indices in self._own:
            gradient += np.bincount(indices, word_errors, self.size)
        for indices in self._beside:
            gradient += np.bincount(indices, errors, self.size)
        gradient[[_UNSEEN, _BIAS]] = 0.0, errors.sum()
        return gradient


def _word_and_prefix_forms(vocabulary: pa.Array) -> list[pa.Array]:
    return [
        vocabulary,
        *(pc.utf8_slice_codeunits(vocabulary, 0, n) for n in _PREFIX_LENGTHS),
    ]


def _tags_from_labels(
    words: Words, is_toxic: np.ndarray, settings: TrainingSettings
) -> np.ndarray:
    """Tag the tokens of toxic texts whose word or prefix is overrepresented in toxic texts.

    Forms are tested from most to least specific, counting only words not yet flagged, so that a
    short prefix is not selected just because some toxic words happen to begin with it.
    """
    in_toxic_text = is_toxic[parent_indices(words.bounds)]
    is_novel = _novel_trigram_mask(words.codes)
    vocab_size = len(words.vocabulary)
    toxic_counts = np.bincount(
        words.codes[is_novel & in_toxic_text], minlength=vocab_size
    )
    clean_counts = np.bincount(
        words.codes[is_novel & ~in_toxic_text], minlength=vocab_size
    )
    is_flagged = np.zeros(vocab_size, bool)
    if toxic_counts.any() and clean_counts.any():
        toxic_rate = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())
        min_odds = settings.min_lift * toxic_rate / (1 - toxic_rate)
        for form in _word_and_prefix_forms(words.vocabulary):
            form_codes = np.asarray(form.dictionary_encode().indices)
            toxic_freq, clean_freq = (
                np.bincount(form_codes, counts * ~is_flagged)
                for counts in (toxic_counts, clean_counts)
            )
            llr = _log_likelihood_ratio_term(
                toxic_freq, (toxic_freq + clean_freq) * toxic_rate
            )
            llr += _log_likelihood_ratio_term(
                clean_freq, (toxic_freq + clean_freq) * (1 - toxic_rate)
            )
            is_toxic_form = (llr >= settings.min_evidence) & (
                toxic_freq >= min_odds * clean_freq
            )
            is_flagged |= is_toxic_form[form_codes]
    return is_flagged[words.codes] & in_toxic_text


def _novel_trigram_mask(codes: np.ndarray) -> np.ndarray:
    """Select tokens that neither start nor end a repeated trigram, so copied text counts once."""
    is_duplicate = (
        pd.DataFrame({0: codes[:-2], 1: codes[1:-1], 2: codes[2:]})
        .duplicated()
        .to_numpy()
    )
    is_novel = np.ones(len(codes), bool)
    is_novel[:-2] &= ~is_duplicate
    is_novel[2:] &= ~is_duplicate
    return is_novel


def _log_likelihood_ratio_term(
    observed: np.ndarray, expected: np.ndarray
) -> np.ndarray:
    ratio = np.divide(
        observed, expected, out=np.ones(len(observed)), where=observed > 0
    )
    return observed * np.log(ratio)


def _apply_spans(tags: np.ndarray, words: Words, annotations: list) -> None:
    """Overwrite the tags of each annotated text: a token is tagged if a span overlaps it."""
    for doc_start, doc_end, spans in zip(words.bounds, words.bounds[1:], annotations):
        if spans is not None:
            starts = words.starts[doc_start:doc_end]
            ends = words.ends[doc_start:doc_end]
            tags[doc_start:doc_end] = False
            for span in spans:
                if span and None not in span.values():
                    tags[doc_start:doc_end] |= (starts < span["end"]) & (
                        ends > span["start"]
                    )


def _fit_crf(
    words: Words, tags: np.ndarray, settings: TrainingSettings
) -> ToxicityModel:
    """Maximise the L2-regularised likelihood of the tags, using frequent or tagged features."""
    support = np.bincount(words.codes, 1.0 + 2.0 * tags, len(words.vocabulary))
    word_features = [
        form.dictionary.filter(np.bincount(form.indices, support) >= 3)
        for form in map(pc.dictionary_encode, _word_and_prefix_forms(words.vocabulary))
    ]
    context_features = words.vocabulary.filter(support >= 20)
    features = [*word_features, context_features, context_features]
    design = _DesignMatrix(features, words)
    tagged_pairs = tags.sum() - len(true_runs(tags, words.bounds)[0])
    prior = np.zeros(design.size)
    prior[_BIAS] = np.log((tags.sum() + 1e-9) / (len(tags) + 1))

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design.logits(weights)
        delta = weights - prior
        posterior = crf.forward_backward(logits, words.bounds, weights[_TRANSITION])
        gold_score = logits[tags].sum() + weights[_TRANSITION] * tagged_pairs
        gradient = design.gradient(posterior.marginals - tags)
        gradient[_TRANSITION] = posterior.tagged_neighbours - tagged_pairs
        loss = (
            posterior.log_partition
            - gold_score
            + settings.penalty * (delta @ delta) / 2
        )
        return loss, gradient + settings.penalty * delta

    weights = crf.minimise_lbfgs(objective, prior, settings.iterations)
    return ToxicityModel(features, weights, _DEFAULT_SCALE)


def _fit_calibration(doc_features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression of document labels on their features, allowing for label noise."""
    signs = np.where(is_toxic, 1.0, -1.0)

    def objective(scale: np.ndarray) -> tuple[float, np.ndarray]:
        label_probs = _logistic(signs * (doc_features @ scale))
        delta = scale - _DEFAULT_SCALE
        likelihood = _LABEL_NOISE_RATE + (1 - 2 * _LABEL_NOISE_RATE) * label_probs
        logit_grads = (
            (1 - 2 * _LABEL_NOISE_RATE)
            * label_probs
            * (1 - label_probs)
            * signs
            / likelihood
        )
        return (
            delta @ delta / 20 - np.log(likelihood).sum(),
            delta / 10 - logit_grads @ doc_features,
        )

    return crf.minimise_lbfgs(objective, _DEFAULT_SCALE, iterations=100)


def _document_features(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    log_scores = np.log(row_sums(marginals**2, offsets, float) + 0.01)
    return np.column_stack([np.ones(len(log_scores)), log_scores])


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
