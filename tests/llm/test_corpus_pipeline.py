"""End-to-end pipeline tests on a small corpus with an injected test case for each stage."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import tokenizers

import corpus_pipeline
from cartweave.sources.tables import read_saved_table
from cartweave.workspace import materialize
from tests.llm.samples import generate_prose
from tests.llm.test_toxicity import TRAINING_ROWS, generate_toxic_text

# The email address is fictitious.
INJECTED_ROWS = [
    (1000, generate_toxic_text(1000)),
    (1001, "too short"),
    (1002, None),
    (1003, ""),
    (1004, generate_prose("copied", 6000)),
    (1004, generate_prose("copied", 6000)),
    (1005, generate_prose("copied", 6000) + " again"),
    (1006, f"{generate_prose('private', 70)} someone@example.org"),
    (None, generate_prose("no id", 70)),
]


def write_corpus(folder, rows):
    ids = [doc_id for doc_id, _ in rows]
    texts = [text for _, text in rows]
    docs = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "n_chars": pa.nulls(len(rows), pa.int64()),
        **{
            name: pa.nulls(len(rows), pa.string())
            for name in ("lang", "score", "kept", "ids")
        },
    }
    labelled_ids = [doc_id for doc_id, _ in TRAINING_ROWS if doc_id in ids]
    labels = {
        "doc_id": pa.array(labelled_ids, pa.int64()),
        "toxic": pa.array(
            [int(doc_id % 4 == 0) for doc_id in labelled_ids], pa.int32()
        ),
    }
    pq.write_table(pa.table(docs), folder / "documents.parquet")
    pq.write_table(pa.table(labels), folder / "labels.parquet")
    return str(folder)


def test_each_stage_produces_expected_output(spark, tmp_path, tokenizer_dir):
    folder = write_corpus(tmp_path, TRAINING_ROWS + INJECTED_ROWS)
    tables = [read_saved_table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], folder)))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])

    *stage_rows, redacted, pieces = [table.collect() for table in tables]
    ids = [{row.doc_id for row in rows} for rows in stage_rows]
    assert ids[0] - ids[1] == {1000, *range(0, 160, 4)}
    assert ids[1] - ids[2] == {1001, 1002, 1003}
    assert ids[2] - ids[3] == {1005} and len(redacted) == len(ids[3])
    texts = {row.doc_id: row.text for row in redacted if row.n_chars == len(row.text)}
    assert texts[1006].endswith(" [EMAIL]")

    encode = tokenizers.Tokenizer.from_file(
        str(tokenizer_dir / "word_bpe_49k.json")
    ).encode
    packed_tokens = {doc_id: [] for doc_id in texts}
    for piece in sorted(pieces, key=lambda piece: piece.start):
        packed_tokens[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert packed_tokens == {
        doc_id: [*encode(text).ids, 2] for doc_id, text in texts.items()
    }


def test_empty_corpus_returns_no_sequences_and_preserves_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
    assert (tmp_path / "documents.parquet").exists()
