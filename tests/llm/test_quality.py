"""Test quality counts against SQL, and compression bands against direct zstd compression."""

import base64
import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
import zstandard

from cartweave.llm import quality, queries
from cartweave.sources.tables import read_saved_table
from tests.llm.samples import EDGE_CASE_ROWS, generate_prose
from tests.support import assert_rows, collect_sorted_rows


def generate_base64_noise(num_words):
    """Return synthetic text whose words are Base64-encoded random bytes."""
    rng = random.Random(num_words)
    return " ".join(
        base64.b64encode(rng.randbytes(30)).decode() for _ in range(num_words)
    )


def generate_placeholder_text(num_words):
    return " ".join(
        f"placeholder-placeholder-placeholder-{i}" for i in range(num_words)
    )


def padded(seed, num_words):
    """Return deliberately corrupted test prose with a run of symbols between words."""
    return generate_prose(seed, num_words).replace(" ", "#### ")


def generate_varied_length_docs():
    return [(i, generate_prose(i, round(100 * 2 ** (i / 100)))) for i in range(500)]


def test_counts_match_sql_on_real_and_edge_case_rows(spark, data_dir, documents):
    real_rows = (
        read_saved_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    docs = documents(EDGE_CASE_ROWS + real_rows)
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        expected = pa.table(connection.sql(queries.WORD_AND_LINE_COUNTS_SQL))
    assert_rows(
        quality.assess_quality(docs).select(expected.column_names),
        collect_sorted_rows(expected),
    )


def test_each_rule_rejects_with_expected_reason(documents):
    cases = [
        (None, "too_few_words"),
        (generate_prose(0, 49), "too_few_words"),
        (generate_prose(0, 50), None),
        (generate_prose(1, 200_000), None),
        (
            f"{generate_prose(2, 25)} x {generate_prose(3, 48)} y {generate_prose(2, 25)}",
            None,
        ),
        (
            f"{generate_prose(2, 26)} x {generate_prose(3, 48)} y {generate_prose(2, 26)}",
            "repeated_words",
        ),
        (generate_placeholder_text(100), "repetitive"),
        (generate_base64_noise(100), "incompressible"),
        (
            f"{generate_prose(4, 1500)} {generate_placeholder_text(140)}",
            "repetitive_chunks",
        ),
        (
            f"{generate_prose(4, 1500)} {generate_base64_noise(130)}",
            "incompressible_chunks",
        ),
    ]
    docs = documents([(i, text) for i, (text, _) in enumerate(cases)])
    decisions = quality.assess_quality(docs).select("doc_id", "reason", "kept")
    assert_rows(
        decisions, [(i, reason, not reason) for i, (_, reason) in enumerate(cases)]
    )
    filtered = quality.remove_low_quality(docs)
    assert filtered.schema == docs.schema
    assert_rows(filtered.select("doc_id", "kept"), [(i, "extra") for i in (2, 3, 4)])


def test_compression_ratio_and_chunks_cover_full_text(documents):
    compress = zstandard.ZstdCompressor(3, write_content_size=False).compress
    for row in quality.assess_quality(documents(EDGE_CASE_ROWS)).collect():
        data = (row.text or "").encode()
        assert row.compression_ratio == (
            len(compress(data)) / len(data) if data else None
        )
        assert row.n_chunks == (
            len(range(0, len(data), 1024)) if len(data) >= 1024 else 0
        )


def test_calibrated_bands_adapt_to_corpus(documents):
    repetitive_rows = [(i, generate_placeholder_text(100 + i)) for i in range(60)]
    docs = documents([*repetitive_rows, (-1, generate_prose(0, 800)), (-2, None)])
    assert_rows(quality.remove_low_quality(docs).select("doc_id"), [(-1,)])
    filtered = quality.remove_low_quality(docs, quality.calibrate_bands(docs))
    assert_rows(filtered.select("doc_id", "text"), repetitive_rows)
    assert quality.calibrate_bands(documents([])) == quality.QualityRules()


def test_calibrated_lower_bounds_reject_padding_and_keep_prose_of_any_length(documents):
    clean_rows = [
        *generate_varied_length_docs(),
        (-1, generate_prose(0, 50)),
        (-2, generate_prose(1, 100_000)),
    ]
    docs = documents([*clean_rows, (-3, padded(2, 600)), (-4, None), (-5, "")])
    assert quality.assess_quality(docs).where("doc_id = -3").first().kept
    filtered = quality.remove_low_quality(docs, quality.calibrate_lower_bounds(docs))
    assert_rows(filtered.select("doc_id", "text"), clean_rows)


@pytest.mark.parametrize("every", [20, 8, 3, 1])
def test_rejects_padded_length_outliers_at_any_corpus_size(documents, every):
    clean_rows = [
        *generate_varied_length_docs()[::every],
        (-1, generate_prose(1, 10_000)),
        (-2, generate_prose(2, 100_000)),
    ]
    docs = documents([*clean_rows, (-3, padded(3, 6_000)), (-4, padded(4, 100_000))])
    assert quality.remove_low_quality(docs).count() == len(clean_rows) + 2
    filtered = quality.remove_low_quality(docs, quality.calibrate_lower_bounds(docs))
    assert_rows(filtered.select("doc_id"), [(i,) for i, _ in clean_rows])


def test_keeps_prose_that_compresses_better_with_length(documents):
    rng = random.Random(0)
    vocabulary = ["".join(rng.choices("etaoinshrdlu", k=7)) for _ in range(6000)]
    lengths = [8000] * 30 + [200_000]
    docs = documents(
        [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate(lengths)]
    )
    rules = quality.calibrate_lower_bounds(docs)
    longest = (
        quality.assess_quality(docs, rules).where("doc_id = 30").drop("text").first()
    )
    assert longest.kept and longest.compression_ratio < max(rules.floors)[1]


def test_chunk_ratios_detect_padding_missed_by_document_ratio(documents):
    # High-variance short texts get a permissive lower bound, which must not be applied to chunks.
    varied_rows = [
        (1000 + i, f"{generate_prose(i, 150)} {generate_base64_noise(1 + i % 6)}")
        for i in range(200)
    ]
    clean_rows = [
        *generate_varied_length_docs(),
        *varied_rows,
        (-1, f"{generate_prose(1, 9000)} {padded(2, 300)}"),
    ]
    docs = documents(
        [
            *clean_rows,
            (
                -2,
                f"{generate_prose(3, 3000)} {generate_base64_noise(60)} {padded(4, 1700)}",
            ),
        ]
    )
    rejected = quality.assess_quality(docs, quality.calibrate_lower_bounds(docs)).where(
        "NOT kept"
    )
    assert_rows(rejected.select("doc_id", "reason"), [(-2, "repetitive_chunks")])


def test_chunk_ratios_flag_most_long_low_quality_docs_without_false_positives(
    spark, data_dir
):
    dataset_dir = str(Path(data_dir).with_name("sf0.1"))
    long_docs = queries.quality_decisions(spark, dataset_dir).where(
        "NOT base_failed AND n_chunks >= 10"
    )
    labelled = long_docs.join(
        read_saved_table(spark, dataset_dir, "labels"), "doc_id"
    ).toPandas()
    rejection_rate = (
        (3 * labelled.n_repetitive_chunks > labelled.n_chunks)
        .groupby(labelled.quality)
        .mean()
    )
    assert rejection_rate[1] == 0 and rejection_rate[0] > 0.5


def test_near_duplicates_do_not_skew_lower_bounds_of_sparse_length_buckets(documents):
    high_entropy_text = f"{generate_prose(0, 400)} {generate_base64_noise(12)}"
    rows = generate_varied_length_docs()[::20] + [
        (1000 + i, f"{high_entropy_text} {i % 7}") for i in range(1000)
    ]
    docs = documents(rows)
    assert quality.remove_low_quality(
        docs, quality.calibrate_lower_bounds(docs)
    ).count() == len(rows)


def test_near_duplicates_do_not_raise_lower_bound_above_other_docs(documents):
    high_entropy_text = f"{generate_prose(0, 400)} {generate_base64_noise(12)}"
    rows = generate_varied_length_docs() + [
        (1000 + i, f"{high_entropy_text} {i % 7}") for i in range(1000)
    ]
    docs = documents(rows)
    filtered = quality.remove_low_quality(docs, quality.calibrate_lower_bounds(docs))
    assert_rows(filtered.select("doc_id", "text"), rows)


def test_small_or_edge_case_corpus_keeps_default_lower_bounds(documents):
    for rows in ([], EDGE_CASE_ROWS, [(None, None)] * 50):
        assert quality.calibrate_lower_bounds(documents(rows)) == quality.QualityRules()


def test_empty_input_returns_no_rows(documents):
    assert quality.assess_quality(documents([])).collect() == []


def test_invalid_utf8_byte_counts_as_one_character(spark):
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF2062') AS text")
    assert_rows(quality.assess_quality(docs).select("n_words", "word_chars"), [(2, 3)])


def test_bands_keep_docs_labelled_high_quality(spark, data_dir):
    decisions = queries.quality_decisions(spark, data_dir)
    high_quality = decisions.join(
        read_saved_table(spark, data_dir, "labels").where("quality = 1"), "doc_id"
    )
    assert {row.kept for row in high_quality.where("NOT base_failed").collect()} == {
        True
    }


def test_bands_reject_low_quality_docs_that_pass_base_rules(spark, data_dir):
    dataset_dir = str(Path(data_dir).with_name("sf0.1"))
    decisions = queries.quality_decisions(spark, dataset_dir).where("NOT base_failed")
    labelled = decisions.join(
        read_saved_table(spark, dataset_dir, "labels"), "doc_id"
    ).toPandas()
    retention_rate = labelled.groupby("quality").kept.mean()
    assert retention_rate[1] > 0.999 and retention_rate[0] < 0.75
