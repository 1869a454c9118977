"""Test the corpus queries against their reference SQL on the supplied corpus and edge-case rows."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmill.llm import queries
from starmill.statements import statement
from tests.support import to_multiset, get_data_folder


@pytest.fixture(params=["supplied", "odd"])
def folder(request, tmp_path) -> str:
    if request.param == "supplied":
        return get_data_folder("sf0.01")
    line = "One two three four five six seven eight nine ten eleven twelve thirteen"
    texts = [
        None,
        "",
        " \t\n",
        line,
        f"\n{line} \r\n more\x0b",
        line.upper(),
        "Short item!",
        "short  item",
        "\xa0É",
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    items = {
        "item_id": [9, 10, 11, 12],
        "text": [line, "Three, four", "short item", None],
    }
    pq.write_table(pa.table(items), tmp_path / "benchmark.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    "query",
    [
        queries.substring_dedup,
        queries.near_duplicate_classes,
        queries.benchmark_contamination,
    ],
)
def test_query_matches_reference_sql(spark, folder, query):
    result_df = query(spark, folder)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
            )
        expected = connection.sql(statement(query.__name__))
        assert result_df.columns == expected.columns and to_multiset(
            result_df
        ) == to_multiset(expected.fetchall())
