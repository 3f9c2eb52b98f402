"""The labels to learn from, bounded samples of their texts, and the split that keeps a quarter of the labels for testing."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

#: Labelled texts per class that a classifier is fitted on, about.
ROWS_PER_CLASS = 1500


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a row's label is kept for testing: one id in four, by checksum of the id as text; false without an id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def labels_to_learn(labels: DataFrame, label: str, id_column: str = "doc_id") -> DataFrame:
    """Id and ``label`` (0 or 1) of every labelled row that is not held out."""
    return (labels.where(~held_out(id_column) & F.col(id_column).isNotNull() & F.col(label).isin(0, 1))
            .select(id_column, F.col(label).cast("int").alias("label")))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int = ROWS_PER_CLASS,
                    id_column: str = "doc_id", text: str = "text") -> tuple[pd.DataFrame, dict[int, int]]:
    """Columns ``text`` and ``label`` of about ``rows_per_class`` texts of each class, and the size of each class.

    Held-out ids and null labels are left out.  The rows are drawn by a hash of
    their id, so the same tables always give the same sample.  Null texts are empty.
    """
    usable = labels_to_learn(labels, label, id_column)
    sizes = {row.label: row.n for row in usable.groupBy("label").agg(F.count("*").alias("n")).collect()}
    share = F.lit(0.0)
    for value, rows in sizes.items():
        share = F.when(F.col("label") == value, min(1.0, rows_per_class / rows)).otherwise(share)
    drawn = usable.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 20)) < share * (1 << 20))
    # the draw is bounded by the parameter, so it may be replicated
    sample = (docs.select(id_column, F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(drawn), id_column)
              .select(id_column, "text", "label").toPandas())
    return sample.sort_values([id_column, "text"]).drop(columns=id_column).reset_index(drop=True), sizes
