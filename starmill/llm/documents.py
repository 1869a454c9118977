"""Shared schema conventions and helpers for document tables.

A document table has an integer `doc_id`, a `text` and any number of other columns. Documents are identified by ID
and text together: duplicate rows are one document, while different texts with the same or a null ID stay distinct.
When an operator adds a column, it overwrites any existing column of that name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key(docs: DataFrame) -> Column:
    """Return the document join key. It is never null, even if `doc_id` is."""
    return F.struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.xxhash64(docs["text"]).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column. If `n_chars` exists, recompute it for rows whose text changed."""
    temp_col = unique_column_name(docs, "new_text")
    updated = docs.withColumn(temp_col, text)
    new_text = F.col(temp_col)
    if "n_chars" in docs.columns:
        length = F.length(new_text).cast(docs.schema["n_chars"].dataType)
        updated = updated.withColumn(
            "n_chars",
            F.when(new_text != F.col("text"), length).otherwise(F.col("n_chars")),
        )
    return updated.withColumn("text", new_text).drop(temp_col)


def deduplicate_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one binary `label` per `doc_id`. Nulls are ignored, and conflicts resolve to 1."""
    binary_labels = labels.select(
        F.col("doc_id").cast("long"),
        (F.col(label_col).cast("int") > 0).cast("int").alias("label"),
    )
    return binary_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
