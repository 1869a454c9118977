"""Tests for reading and restoring CSV exports. All lines, including the malformed ones, are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from starmill import schemas
from starmill.schemas import DATE, INT, TEXT, TIMESTAMP
from starmill.sources import csv_files
from starmill.sources.csv_files import (
    find_feed_path,
    read_validated_csv,
    read_typed_csv,
)
from starmill.sources.export import write_csv_files
from tests.support import to_multiset

MIXED_TYPES_SCHEMA = schemas.table(n=INT, name=TEXT, day=DATE, at=TIMESTAMP)
TEXT_SCHEMA = schemas.RAW_SCHEMAS[schemas.LOCATIONS]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_maps_fields_by_position_and_preserves_spaces_and_quotes(
    spark, tmp_path, line_end
):
    lines = [
        "\ufeffany,header",
        '+7, "Zoë" ,2024-02-29,2024-03-31 02:30:00',
        "",
        "  ",
        ",,,",
        "-0, ,,2024-03-31",
    ]
    (tmp_path / "feed.csv").write_bytes(line_end.join(lines).encode())
    assert to_multiset(
        read_typed_csv(spark, str(tmp_path), MIXED_TYPES_SCHEMA)
    ) == to_multiset(
        [
            (7, ' "Zoë" ', date(2024, 2, 29), datetime(2024, 3, 31, 2, 30)),
            (None, None, None, None),
            (0, " ", None, datetime(2024, 3, 31)),
        ]
    )


def test_malformed_lines_get_first_matching_rejection_reason(spark, tmp_path):
    reasons = {
        "\t": "field_count",
        "x,a,": "field_count",
        '1,"a, b",,': "field_count",
        " 1,a,,": "bad_value",
        "1.0,a,,": "bad_value",
        "2147483648,a,,": "bad_value",
        "1,a,2023-02-29,": "bad_value",
        "1,a,2023-2-3,": "bad_value",
        "1,a,,2023-02-03T10:00:00": "bad_value",
        "1,a,,2023-02-03 24:00:00": "bad_value",
        f"x,{'a' * 51},,": "bad_value",
        f"1,{'a' * 50} ,,": "too_long",
    }
    (tmp_path / "a+b 1.csv").write_text(
        "\n".join(["header", *reasons, f"1,{'😀' * 50},,"]), encoding="utf-8"
    )
    validated = read_validated_csv(spark, str(tmp_path), MIXED_TYPES_SCHEMA).select(
        "file_name", "line_text", "reason"
    )
    assert to_multiset(validated) == to_multiset(
        ("a+b 1.csv", *line) for line in [*reasons.items(), (None, None)]
    )


def test_skips_only_first_line_regardless_of_content(spark, tmp_path):
    (tmp_path / "blank_header.csv").write_text("\na,1\n")
    (tmp_path / "repeated_header.csv").write_text("b,2\nb,2\nb,2\n")
    (tmp_path / "only_header.csv").write_text("c,3")
    (tmp_path / "nothing.csv").write_text("")
    assert to_multiset(
        read_typed_csv(spark, str(tmp_path), TEXT_SCHEMA)
    ) == to_multiset([("a", "1"), ("b", "2"), ("b", "2")])


def test_multi_split_read_drops_only_header(spark, tmp_path):
    records = [(f"key {n}", f"value {n}") for n in range(3000)]
    (tmp_path / "large.csv").write_text(
        "\r\n".join(map(",".join, [("cid", "cntry"), *records]))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        assert to_multiset(
            read_typed_csv(spark, str(tmp_path), TEXT_SCHEMA)
        ) == to_multiset(records)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_inconsistent_splits_between_scans_raise_instead_of_dropping_data(
    spark, tmp_path
):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text("header\nx,1\n")
    lines = csv_files.select_lines_with_metadata(spark.read.text(str(tmp_path)))
    assert lines.rdd.getNumPartitions() == 2
    splits = csv_files._summarize_first_splits(
        csv_files._add_line_positions(lines.coalesce(1))
    )
    with pytest.raises(PySparkException, match="split in two ways"):
        csv_files._drop_headers(csv_files._add_line_positions(lines), splits).collect()


def test_long_archived_file_round_trips_through_part_files(spark, frame, tmp_path):
    records = [(f"key {n}", f"value {n}") for n in range(100)]
    lines = [
        (schemas.LOCATIONS, "long.csv", n, ",".join(record))
        for n, record in enumerate(records, start=25)
    ]
    write_csv_files(
        frame(lines[::-1], schemas.EXPORT_SCHEMA),
        str(tmp_path / "source"),
        lines_per_part=20,
    )
    restored = read_validated_csv(
        spark,
        find_feed_path(spark, str(tmp_path / "source"), schemas.LOCATIONS),
        TEXT_SCHEMA,
    )
    assert len(restored.inputFiles()) == 6
    assert to_multiset(restored.select("cid", "cntry", "file_name")) == to_multiset(
        (*record, "long.csv") for record in records[1:]
    )


@pytest.mark.parametrize(
    "path",
    ["erp_loc_a101/any name.csv", "LOC_A101.csv", "source_erp/loc_a101_0001.csv"],
)
def test_feeds_are_found_by_folder_or_by_file_name(spark, tmp_path, path):
    (tmp_path / path).parent.mkdir(exist_ok=True)
    (tmp_path / path).write_text("CID,CNTRY\nKD-1,US\n")
    feed_path = find_feed_path(spark, str(tmp_path), schemas.LOCATIONS)
    assert to_multiset(read_typed_csv(spark, feed_path, TEXT_SCHEMA)) == to_multiset(
        [("KD-1", "US")]
    )
    assert find_feed_path(spark, str(tmp_path), schemas.SALES) is None


@pytest.mark.parametrize("count", [3, 40])
def test_feed_files_with_glob_characters_are_found_in_root_and_subfolder(
    spark, tmp_path, count
):
    (tmp_path / "late").mkdir()
    for n in range(count):
        (tmp_path / ("late" if n % 2 else "") / f"loc_a101 [{n}].csv").write_text(
            f"CID,CNTRY\n{n},US\n"
        )
    feed_path = find_feed_path(spark, str(tmp_path), schemas.LOCATIONS)
    assert to_multiset(read_typed_csv(spark, feed_path, TEXT_SCHEMA)) == to_multiset(
        (str(n), "US") for n in range(count)
    )
