"""Queries that run each operator on a full table in a data directory, with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartweave.llm import (
    cost_packing,
    language,
    licenses,
    personal_data,
    piece_sampling,
    quality,
    range_join,
    simhash,
    token_matrices,
    toxicity,
)
from cartweave.llm.columns import doc_id, repartition_if_small
from cartweave.llm.license_texts import standard_templates
from cartweave.llm.token_pieces import Tokenizer
from cartweave.sources.tables import read_saved_table, table_path
from cartweave.workspace import resolve_output_folder

SEQUENCE_TOKENS = 4096


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans; 20% are held out from training."""
    scored_df = toxicity.score(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_held_out(5, 0), "score", "predicted", "toxic_spans"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of its seed spans, and all its spans."""
    pii_df = personal_data.find(_read_documents(spark, data_dir))

    def format_spans(kind: str) -> Column:
        spans = F.filter("pii_spans", lambda span: span["kind"] == kind)
        return F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )

    seed_spans = list(map(format_spans, personal_data.PII_FORMATS))
    discovered_spans = format_spans(personal_data.DISCOVERED_KIND)
    return pii_df.select(
        "doc_id",
        *(
            F.size(format_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in personal_data.PII_FORMATS
        ),
        F.sha2(F.concat_ws(",", *seed_spans), 256).alias("base_sha256"),
        F.concat_ws(",", *seed_spans, discovered_spans).alias("spans"),
        F.size(discovered_spans).cast("bigint").alias("n_discovered"),
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, and the span and coverage of each notice or licence text."""
    index = licenses.TemplateIndex(standard_templates())
    matches = F.col("license_matches")
    return licenses.detect_licenses(_read_documents(spark, data_dir), index).select(
        "doc_id",
        F.size(matches).cast("bigint").alias("n_matches"),
        F.array_join(F.sort_array(F.array_distinct(matches["license"])), ",").alias(
            "licenses"
        ),
        F.array_max(matches["coverage"]).alias("best_coverage"),
        matches.alias("matches"),
    )


def quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and line counts, compression metrics and keep/drop decision."""
    docs = _read_documents(spark, data_dir)
    return quality.assess_quality(docs, quality.calibrate_lower_bounds(docs)).drop(
        "text"
    )


def cost_balanced_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in cost-balanced sequences and token id checksum."""
    return packed_pieces(_read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def packed_token_matrices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as matrices of byte-level token ids, and return the stored rows."""
    tokenizer_path = _tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    tokenizer = Tokenizer.load(tokenizer_path, end_id=50256, by_word=True)
    output_path = table_path(resolve_output_folder(spark, output_dir), "token_matrices")
    docs = _read_documents(spark, data_dir)
    return token_matrices.write_matrices(
        docs, output_path, tokenizer, SEQUENCE_TOKENS, tokenizer.end_id
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate component."""
    groups_df = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups_df.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a SentencePiece segmentation per document and report whether it decodes losslessly."""
    model = piece_sampling.PieceModel.load(
        _tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    )
    encoded_df = piece_sampling.encode(
        _read_documents(spark, data_dir), model, verify=True
    )
    n_pieces = F.array_size("piece_ids").cast("bigint").alias("n_pieces")
    return encoded_df.select("doc_id", n_pieces, "lossless", "piece_ids")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label near-duplicate count, component id and keep/drop decision."""
    return range_join.near_duplicate_vectors(
        read_saved_table(spark, data_dir, "embeddings")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language; 25% are held out from training."""
    model = language.fit(
        read_saved_table(spark, data_dir, "documents").filter(_fold_id(4) != 2)
    )
    predictions_df = language.identify_language(_read_documents(spark, data_dir), model)
    return predictions_df.select(
        "doc_id", _is_held_out(4, 2), "lang_pred", "score", "match_length"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labelled documents that are not held out."""
    train_labels_df = read_saved_table(spark, data_dir, "labels").filter(
        _fold_id(5) != 0
    )
    return toxicity.fit(_read_documents(spark, data_dir), train_labels_df)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents as word-level token ids into cost-balanced sequences, one row per piece."""
    tokenizer_path = _tokenizer_path(tokenizer_dir, "word_bpe_49k.json")
    tokenizer = Tokenizer.load(tokenizer_path, end_id=2, by_word=True)
    return cost_packing.pack_by_cost(docs, tokenizer, SEQUENCE_TOKENS).select(
        *("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "cost", "ids"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = repartition_if_small(read_saved_table(spark, data_dir, "documents"))
    return docs.select(doc_id(), F.col("text").cast("string"))


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _is_held_out(n_folds: int, holdout_fold: int) -> Column:
    """Flag rows excluded from training: the holdout fold, plus null ids, which have no fold."""
    return (F.coalesce(_fold_id(n_folds), F.lit(holdout_fold)) == holdout_fold).alias(
        "held_out"
    )


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"give the folder that holds {filename}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, filename)


WORD_AND_LINE_COUNTS_SQL = r"""
WITH texts AS (
  SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), placed AS (
  SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
  SELECT row_id, place, word, lead(word) OVER later AS second, lead(word, 2) OVER later AS third
  FROM placed WINDOW later AS (PARTITION BY row_id ORDER BY place)
), repeated AS (
  SELECT row_id, place FROM windows WHERE third IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY row_id, word, second, third) > 1
), covered AS (
  SELECT row_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY ALL
), counted AS (
  SELECT doc_id, text, words, coalesce(n, 0) AS n_repeat_words,
         [line FOR line IN string_split(text, chr(10))
          IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
  FROM texts LEFT JOIN covered USING (row_id)
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM counted
"""
