"""Restore the files of a CSV export that was archived as a table of lines."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.schemas import RAW_SCHEMAS
from starmill.sources.feeds import read_export
from starmill.sources.scratch import generate_scratch_path

LINES_PER_PART = 250_000


def write_csv_files(
    lines: DataFrame,
    folder: str,
    group: str = "feed",
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write each file's lines in order under `<folder>/<group>=<value>/`.

    Large files are split into part files and written in parallel. Readers skip the first line of every part,
    so each part after the first starts with a placeholder header.
    """
    partition_cols = [group, "part", "file_name"]
    lines = lines.select(group, "file_name", "line_no", "line_text").withColumn(
        "part", F.floor(F.col("line_no") / lines_per_part)
    )
    # Line numbers are 32-bit, which bounds the number of parts collected per file.
    file_parts = lines.groupBy(group, "file_name").agg(
        F.collect_set("part").alias("parts")
    )
    later_parts_expr = "explode(array_remove(parts, array_min(parts))) AS part"
    placeholder_headers = file_parts.selectExpr(
        group, "file_name", later_parts_expr, "'continued' AS line_text"
    )
    sorted_lines = (
        lines.unionByName(placeholder_headers, allowMissingColumns=True)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, F.asc_nulls_first("line_no"))
    )
    sorted_lines.drop("line_no").write.partitionBy(*partition_cols).text(folder)


def restore_export(
    spark: SparkSession, folder: str, feeds: Collection[str] = tuple(RAW_SCHEMAS)
) -> str:
    """Restore `feeds` from the export archived in `folder` to scratch space and return the new source folder."""
    source = generate_scratch_path(spark, "source")
    write_csv_files(
        read_export(spark, folder).filter(F.col("feed").isin(*feeds)), source
    )
    return source
