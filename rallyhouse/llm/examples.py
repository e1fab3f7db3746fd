"""Sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallyhouse.llm.frames import text_or_empty, uniform_hash


def in_fold(id_col: str, fold: int, num_folds: int) -> Column:
    """Return whether the id string's CRC-32 modulo `num_folds` is `fold`; false for a null id."""
    return (F.crc32(F.col(id_col).cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_labels: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to `max_labels` labels and return their documents' full `text` and 0/1 `label`.

    Labels are sampled by a hash of the id, so the result is deterministic. Null ids and other label
    values are skipped, and duplicate labels count once. The limit allows the labels to be
    broadcast, which avoids shuffling the text.
    """
    valid_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    valid_labels = valid_labels.where(
        F.col("id").isNotNull() & F.col("label").isin(0, 1)
    )
    # Downsample first so the final, single-task limit reads only about twice the rows it returns.
    candidates = valid_labels.where(
        uniform_hash("id") * valid_labels.count() < 2 * max_labels
    ).distinct()
    sampled_labels = candidates.orderBy(uniform_hash("id"), "id", "label").limit(
        max_labels
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labelled = texts.join(F.broadcast(sampled_labels), "id")
    return labelled.select(text_or_empty("text").alias("text"), "label")
