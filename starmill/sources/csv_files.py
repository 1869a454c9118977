"""Read CSV exports, validate them against a schema, and report a rejection reason for each invalid line.

The exports are comma-delimited and unquoted, with one header line and empty fields for nulls.
Spark's CSV reader is too permissive: it skips tab-only lines, treats a data line as the header when
the first line is blank, and does not report why a line is malformed. The files are therefore read as
splittable text and validated with column expressions.
"""

import re
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.schemas import BIGINT, DATE, INT, MAX_TEXT_LENGTH, TEXT, TIMESTAMP
from starmill.sources.files import FileSystem

TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# Header positions take 32 bytes per file; above this file count, use a shuffle join instead of a broadcast.
MAX_BROADCAST_FILES = 1_000_000

_FEW_PATHS = 32
_GLOB_SYNTAX = re.compile(r"[\\*?\[\]{}]")

# Required format of a non-empty field per type. Spark's casts alone would also accept ' 5', '2024-2-3', etc.
_DAY = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_FIELD_PATTERNS = {
    TEXT: "[^,]++",
    INT: "[+-]?[0-9]++",
    BIGINT: "[+-]?[0-9]++",
    DATE: _DAY,
    TIMESTAMP: _DAY + "(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?",
}

# Extract the base name, or the partition value for a part file in a `file_name=<name>` folder. Paths are
# percent-encoded once and partition values twice. Unlike in form encoding, a plus sign is literal in both.
_FOLDER_EXPR = "substring_index(substring_index(file_path, '/', -2), '/', 1)"
_FILE_NAME_EXPR = f"""
    CASE
        WHEN NOT startswith({_FOLDER_EXPR}, 'file_name=')
            THEN url_decode(replace(substring_index(file_path, '/', -1), '+', '%2B'))
        WHEN {_FOLDER_EXPR} = 'file_name=__HIVE_DEFAULT_PARTITION__' THEN ''
        ELSE url_decode(url_decode(replace(substring_index({_FOLDER_EXPR}, '=', -1), '+', '%252B')))
    END
"""


def find_feed_path(spark: SparkSession, source: str, feed: str) -> str | None:
    """Return the path or glob of a feed's files in a source folder, or None if there are none.

    Looks for a folder named after the feed (`crm_cust_info/` or `feed=crm_cust_info/`), then for files named after
    the feed without its system prefix (`CUST_INFO*.csv`, case-insensitive) in the source folder or one level below.
    """
    file_glob = "".join(
        f"[{c}{c.upper()}]" if c.isalpha() else c
        for c in f"{feed.partition('_')[2]}*.csv"
    )
    fs = FileSystem(spark, source)
    candidates = (
        f"{source}/{name}"
        for name in (feed, f"feed={feed}", f"{{{file_glob},*/{file_glob}}}")
    )
    return next((path for path in candidates if fs.has_files(path)), None)


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files as typed rows, dropping lines that fail schema validation."""
    return (
        read_validated_csv(spark, path, schema)
        .filter(F.col("reason").isNull())
        .select(*schema.names)
    )


def read_validated_csv(
    spark: SparkSession, path: str, schema: StructType, name_good_lines: bool = True
) -> DataFrame:
    """Read all data lines under `path`, with the columns returned by `parse_and_validate_lines`."""
    # Spark logs a stack trace when its only path is a glob, so expand globs that have few matches.
    matches = [
        _GLOB_SYNTAX.sub(r"\\\g<0>", match)
        for match in islice(FileSystem(spark, path).matching(path), _FEW_PATHS)
    ]
    text_df = spark.read.options(**TEXT_OPTIONS).text(
        matches if 0 < len(matches) < _FEW_PATHS else path
    )
    file_count = len(text_df.inputFiles())
    return parse_and_validate_lines(
        filter_data_lines(select_lines_with_metadata(text_df), file_count),
        schema,
        name_good_lines,
    )


def select_lines_with_metadata(text_df: DataFrame) -> DataFrame:
    """Select each line, without its line ending, and its file split metadata from a batch or streaming text scan."""
    line_expr = r"trim(TRAILING '\r' FROM value) AS line_text"
    return text_df.selectExpr(
        line_expr,
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_block_length",
    )


def filter_data_lines(lines: DataFrame, file_count: int) -> DataFrame:
    """Drop blank lines and the first line of each file, without shuffling the lines.

    Spark's text reader has no line numbers, so a first pass finds the position range of each file's first split
    without parsing. `file_count` is an upper bound on the number of files. If the second pass is split differently,
    a line falls outside its split's range and the job fails rather than mistaking a data line for a header.
    """
    lines = _add_line_positions(lines)
    splits = _summarize_first_splits(lines)
    return _drop_headers(
        lines, F.broadcast(splits) if file_count <= MAX_BROADCAST_FILES else splits
    )


def parse_and_validate_lines(
    lines: DataFrame, schema: StructType, name_good_lines: bool = True
) -> DataFrame:
    """Parse and validate each line, mapping fields to the schema's columns by position.

    Also returns `file_name` and, for invalid lines, `line_text` and the first matching `reason`:
    'field_count', 'bad_value' or 'too_long'. Both are null for valid lines. If `name_good_lines` is False,
    `file_name` is also null for valid lines, since it is expensive to compute.
    """
    casts = []
    bad_value_checks = []
    too_long_checks = []
    for position, column in enumerate(schema):
        field = f"get(fields, {position})"
        name = f"`{column.name}`"
        casts.append(
            f"if({field} <> '', try_cast({field} AS {column.dataType.simpleString()}), NULL) AS {name}"
        )
        if column.dataType == TEXT:
            too_long_checks.append(f"length({name}) > {MAX_TEXT_LENGTH}")
        else:
            bad_value_checks.append(f"({name} IS NULL AND {field} <> '')")
    if bad_value_checks:
        line_pattern = ",".join(
            f"(?:{_FIELD_PATTERNS[column.dataType]})?" for column in schema
        )
        bad_value_checks.append(rf"line_text NOT RLIKE r'\A{line_pattern}\z'")

    reason_expr = f"""
        CASE
            WHEN size(fields) <> {len(schema)} THEN 'field_count'
            WHEN {" OR ".join(bad_value_checks) or "false"} THEN 'bad_value'
            WHEN {" OR ".join(too_long_checks) or "false"} THEN 'too_long'
        END
    """
    parsed = lines.selectExpr("*", "split(line_text, ',') AS fields").selectExpr(
        "*", *casts
    )
    validated = parsed.selectExpr("*", f"{reason_expr} AS reason")
    for name in ("line_text",) if name_good_lines else ("line_text", "file_path"):
        validated = validated.withColumn(
            name, F.expr(f"if(reason IS NULL, NULL, {name})")
        )
    return validated.select(
        *schema.names, F.expr(f"{_FILE_NAME_EXPR} AS file_name"), "line_text", "reason"
    )


def _add_line_positions(lines: DataFrame) -> DataFrame:
    first_split = F.when(F.col("file_block_start") == 0, F.xxhash64("file_path"))
    return lines.withColumns(
        {"position": F.monotonically_increasing_id(), "first_split": first_split}
    )


def _summarize_first_splits(lines: DataFrame) -> DataFrame:
    position_bounds = [
        F.min("position").alias("header"),
        F.max("position").alias("last"),
    ]
    splits = lines.filter(F.isnotnull("first_split")).groupBy("first_split")
    return splits.agg(*position_bounds, F.max("file_block_length").alias("length"))


def _drop_headers(lines: DataFrame, splits: DataFrame) -> DataFrame:
    is_data = """
        CASE
            WHEN first_split IS NULL THEN true
            WHEN position BETWEEN header AND last AND file_block_length = length THEN position > header
            ELSE raise_error(file_path || ' was split in two ways; set spark.sql.files.minPartitionNum')
        END
    """
    joined = lines.join(splits, "first_split", "left")
    return joined.filter(f"if({is_data}, trim(line_text) <> '', false)").select(
        "file_path", "line_text"
    )
