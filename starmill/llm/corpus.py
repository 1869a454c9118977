"""Readers for a text corpus stored as a directory of Parquet tables.

`documents` has doc_id, text, lang, source and n_chars; `labels` has doc_id, quality and toxic; `benchmark` has item_id
and text; `pages` has page_id, url and html; `conversations` has conv_id, turn, role and text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.sources.feeds import get_feed_path

_NUM_FOLDS = 5


def read_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read one table of the corpus."""
    return spark.read.parquet(get_feed_path(corpus_dir, table))


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout split, whose labels are excluded from training."""
    return F.crc32(F.col(id_col).cast("string")) % _NUM_FOLDS == 0


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout split."""
    return read_table(spark, corpus_dir, "labels").filter(~is_held_out())
