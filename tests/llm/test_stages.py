"""Test interrupting, resuming and modifying a multi-stage pipeline."""

import pytest

from cartweave.llm.stages import run_stages
from tests.llm.test_corpus_pipeline import write_corpus
from tests.support import assert_rows

ROWS = [(1, "one"), (1, "one"), (2, None), (None, "")]


def with_text(spark, docs, data_dir):
    return docs.dropna(subset="text")


def distinct(spark, docs, data_dir):
    return docs.distinct()


def stop(spark, docs, data_dir):
    raise InterruptedError


def test_rerun_skips_completed_stages_unless_pipeline_or_input_changes(spark, tmp_path):
    def run(**stages):
        return run_stages(
            spark, list(stages.items()), corpus_dir, str(tmp_path / "out"), ["labels"]
        )

    corpus_dir = write_corpus(tmp_path, ROWS)
    with pytest.raises(InterruptedError):
        run(texts=with_text, unique=stop)
    results = run(texts=stop, unique=distinct)
    assert [result[:3] for result in results] == [("texts", 4, 3), ("unique", 3, 2)]
    assert_rows(spark.read.parquet(results[-1].path).select("doc_id"), [(1,), (None,)])
    assert run(texts=stop, unique=stop) == results

    with pytest.raises(InterruptedError):
        run(unique=stop)
    write_corpus(tmp_path, [])
    assert [result.rows_out for result in run(texts=with_text, unique=distinct)] == [
        0,
        0,
    ]
    assert spark.read.parquet(results[-1].path).count() == 2
