"""Shuffle large numbers of small records, such as one for every few words of a corpus, into bounded-size buckets.

As individual Spark rows, these records would take several times the size of their data. Instead, each task combines
equal records map-side and sends the result as one compressed row per bucket. A record table has 64-bit integer
fields, including `bucket`, and a binary `payload`.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm.arrays import (
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
    run_offsets,
    iter_text_slices,
)
from starmill.session import shuffle_partitions
from starmill.sources.scratch import materialize_with_metric

PACKED_RECORDS_SCHEMA = "bucket int, records long, bytes long, content binary"

# A hash is hot if it alone would fill this fraction of a bucket. Only the most frequent are tracked, at 8 bytes each.
_HOT_HASH_FRACTION = 1 / 8
_MAX_HOT_HASHES = 2**20
# One in this many occurrences is sampled on average. A hash needs several samples for a reliable frequency estimate.
_SAMPLE_INTERVAL = 512
_MIN_SAMPLE_COUNT = 4

_BATCH_BYTES = 16 * 2**20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class BucketLayout(NamedTuple):
    """The bucket count and the sorted hot hashes, which are too frequent for a single bucket.

    The layout only affects how work is partitioned, never the results.
    """

    buckets: int
    hot: np.ndarray

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's bucket, splitting the 64-bit hash space into equal ranges."""
        return ((hashes >> 32) * np.uint64(self.buckets) >> 32).view(np.int64)

    def deliver(
        self, packed: DataFrame, process_bucket: Callable, schema: str
    ) -> DataFrame:
        """Shuffle packed records into one partition per bucket and apply `process_bucket` to its Arrow batches."""
        return packed.repartitionById(self.buckets, "bucket").mapInArrow(
            process_bucket, schema
        )


class PackedShuffle(NamedTuple):
    """Shuffle serializer for records with the given integer `fields` in addition to the bucket.

    Records are processed in batches, and `combine` reduces each batch both before and after the shuffle.
    """

    fields: Sequence[str]
    combine: Callable[[pa.Table], pa.Table] = lambda records: records

    def pack(self, tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
        """Combine and serialize record tables into rows matching `PACKED_RECORDS_SCHEMA`."""
        return (
            _pack_records(self.combine(table), self.fields)
            for table in batch_tables(tables)
        )

    def unpack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Deserialize packed rows into record tables and apply `combine` to each."""
        return map(
            self.combine,
            batch_tables(
                table
                for batch in batches
                for table in _unpack_records(batch, self.fields)
            ),
        )


def plan_bucket_layout(
    docs: DataFrame, hash_texts: Callable[[pa.Array], np.ndarray], per_bucket: int
) -> BucketLayout:
    """Sample hash frequencies across all texts and plan a layout targeting `per_bucket` occurrences per bucket."""

    def sample_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch_slice in iter_text_slices(batches):
            hashes = hash_texts(batch_slice["text"])
            sampled = hashes[rng.random(len(hashes)) < 1 / _SAMPLE_INTERVAL]
            yield pa.record_batch({"hash": sampled.view(np.int64)})

    counts = (
        docs.select("text")
        .mapInArrow(sample_hashes, "hash long")
        .groupBy("hash")
        .count()
    )
    counts, sample_size = materialize_with_metric(counts, F.zeroifnull(F.sum("count")))
    num_buckets = max(
        shuffle_partitions(docs.sparkSession),
        math.ceil(sample_size * _SAMPLE_INTERVAL / per_bucket),
    )
    hot = counts.filter(
        F.col("count")
        >= max(_MIN_SAMPLE_COUNT, _HOT_HASH_FRACTION * sample_size / num_buckets)
    )
    hottest = hot.orderBy(F.desc("count"), "hash").limit(
        min(math.ceil(num_buckets / _HOT_HASH_FRACTION), _MAX_HOT_HASHES)
    )
    return BucketLayout(
        num_buckets, np.sort(hottest.toArrow()["hash"].to_numpy().view(np.uint64))
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete a query's shuffle files when it ends, instead of at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def batch_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Concatenate tables into non-empty batches, flushing once the buffer reaches `_BATCH_BYTES`."""
    buffer, buffered_bytes = [], 0
    for table in filter(len, tables):
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= _BATCH_BYTES:
            batch = pa.concat_tables(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield batch
    if buffer:
        yield pa.concat_tables(buffer).combine_chunks()


def _pack_records(records: pa.Table, fields: Sequence[str]) -> pa.RecordBatch:
    """Serialize records into one compressed row per bucket: field values, then payload lengths, then payloads."""
    records = records.sort_by("bucket")
    buckets = records["bucket"].to_numpy()
    data, offsets = to_byte_buffer(records["payload"].combine_chunks())
    header = np.stack(
        [*(records[name].to_numpy() for name in fields), np.diff(offsets)]
    )
    boundaries = run_offsets(buckets)
    codec = pa.Codec("zstd", 3)
    contents = [
        codec.compress(
            header[:, start:end].tobytes()
            + data[offsets[start] : offsets[end]].tobytes(),
            asbytes=True,
        )
        for start, end in zip(boundaries, boundaries[1:])
    ]
    return pa.record_batch(
        {
            "bucket": buckets[boundaries[:-1]].astype(np.int32),
            "records": np.diff(boundaries),
            "bytes": np.diff(boundaries) * len(header) * 8
            + np.diff(offsets[boundaries]),
            "content": contents,
        }
    )


def _unpack_records(
    packed: pa.RecordBatch, fields: Sequence[str]
) -> Iterator[pa.Table]:
    codec = pa.Codec("zstd")
    header_width = len(fields) + 1
    boundaries = run_offsets(
        lengths_to_offsets(packed["bytes"].to_numpy())[:-1] // (_BATCH_BYTES // 4)
    )
    for start, end in zip(boundaries, boundaries[1:]):
        chunk = packed[start:end].to_pydict()
        headers = []
        payloads = []
        for count, size, content in zip(
            chunk["records"], chunk["bytes"], chunk["content"]
        ):
            decompressed = codec.decompress(content, size)
            headers.append(
                np.frombuffer(decompressed, np.int64, header_width * count).reshape(
                    header_width, count
                )
            )
            payloads.append(decompressed[header_width * count * 8 :])
        *field_values, lengths = np.concatenate(headers, axis=1)
        payload = from_byte_buffer(b"".join(payloads), lengths_to_offsets(lengths))
        bucket = np.repeat(chunk["bucket"], chunk["records"])
        yield pa.table(
            {"bucket": bucket, **dict(zip(fields, field_values)), "payload": payload}
        )
