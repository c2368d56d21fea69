"""Deterministic, size-limited stratified sampling of labelled rows for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions.numbers import DEFAULT_SEED, seeded_uniform
from cartweave.operators.ordering import top_k_per_group
from cartweave.sources.tables import create_local_dataframe


def sample_per_label(
    df: DataFrame, key_col: str, sample_size: int, max_labels: int
) -> DataFrame:
    """Return the ``sample_size`` rows per ``label`` with the lowest hash of the unique ``key_col``.

    Rows are counted per label first, so only a small set of candidates is ranked, however large a
    label is. Raises ``ValueError`` if there are more than ``max_labels`` labels.
    """
    label_counts = df.groupBy("label").count().take(max_labels + 1)
    if len(label_counts) > max_labels:
        raise ValueError(f"there are more than {max_labels} labels")
    schema = f"label {df.schema['label'].dataType.simpleString()}, label_rows bigint"
    with_counts_df = df.join(
        F.broadcast(create_local_dataframe(df.sparkSession, label_counts, schema)),
        "label",
    )
    sample_score = seeded_uniform(DEFAULT_SEED, key_col)
    candidates_df = with_counts_df.filter(
        sample_score * F.col("label_rows") < 1.2 * sample_size + 100
    ).drop("label_rows")
    return top_k_per_group(
        candidates_df, ["label"], [sample_score, key_col], sample_size
    )
