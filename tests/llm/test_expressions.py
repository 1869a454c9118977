"""Test prefix scans over array columns."""

import operator
from itertools import accumulate

from pyspark.sql import functions as F

from starmill.llm.expressions import chunked_scan


def test_chunked_scan_accumulates_across_chunk_boundaries(frame):
    arrays = [
        [(index * 37) % 101 for index in range(length)]
        for length in (0, 1, 255, 256, 257, 1_000)
    ]
    values_col = F.col("values")
    result = frame([(array,) for array in arrays], "values array<int>")
    result = result.select(
        chunked_scan(values_col, operator.add), chunked_scan(values_col, F.greatest)
    ).collect()
    assert [tuple(row) for row in result] == [
        (list(accumulate(array, initial=0)), list(accumulate(array, max, initial=0)))
        for array in arrays
    ]
