"""Compute an upper bound on how many of each set's hashes occur in other sets, using eight bytes per hash.

Each record is a 64-bit integer with the key in the upper half and the value in the lower half. Records need no
header, so their cost is independent of the bucket count. Hashes and digests are truncated to 32 bits, in addition to
the bits that select a bucket. The resulting collisions can cause overcounting but never undercounting.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    find_hashes,
    run_offsets,
    segment_sums,
    iter_text_slices,
)
from starmill.llm.buckets import BucketLayout, batch_tables

_PACKED_RECORDS_SCHEMA = "bucket int, content binary"
_HALF_BITS = 32
_LOWER_HALF_MASK = 2**_HALF_BITS - 1


def digest_to_tag(digest_column: str) -> Column:
    """Return a set's `tag`: the lower 32 bits of its digest, which is the sum of its hashes."""
    return F.col(digest_column).bitwiseAND(_LOWER_HALF_MASK)


def count_repeated_hashes(
    docs: DataFrame,
    build_hash_sets: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    layout: BucketLayout,
) -> DataFrame:
    """Return an upper bound on the number of `repeated` hashes for each `tag` that has any, excluding hot hashes."""

    def build_records(texts: pa.Array) -> pa.Table:
        hashes, bounds = build_hash_sets(texts)
        records = hashes << _HALF_BITS | np.repeat(
            segment_sums(hashes, bounds) & _LOWER_HALF_MASK, np.diff(bounds)
        )
        hot_indices, _ = find_hashes(hashes, layout.hot)
        return pa.table(
            {
                "bucket": np.delete(layout.bucket_of(hashes), hot_indices),
                "record": np.delete(records, hot_indices),
            }
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            _pack,
            batch_tables(
                build_records(chunk["text"]) for chunk in iter_text_slices(batches)
            ),
        )

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, tags = _unpack(batches)
        hash_counts = np.diff(run_offsets(hashes))
        tags, counts = np.unique(
            tags[np.repeat(hash_counts > 1, hash_counts)], return_counts=True
        )
        records = tags << _HALF_BITS | counts.astype(np.uint64)
        if len(records):
            yield _pack(
                pa.table({"bucket": layout.bucket_of(records), "record": records})
            )

    def sum_counts_by_tag(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tags, counts = (half.view(np.int64) for half in _unpack(batches))
        if len(tags):
            tag_offsets = run_offsets(tags)
            yield pa.record_batch(
                {
                    "tag": tags[tag_offsets[:-1]],
                    "repeated": segment_sums(counts, tag_offsets),
                }
            )

    partial_counts = layout.deliver(
        docs.select("text").mapInArrow(pack_partition, _PACKED_RECORDS_SCHEMA),
        count_repeats,
        _PACKED_RECORDS_SCHEMA,
    )
    return layout.deliver(partial_counts, sum_counts_by_tag, "tag long, repeated long")


def _pack(load: pa.Table) -> pa.RecordBatch:
    """Pack the records into one binary row per bucket."""
    buckets = load["bucket"].to_numpy()
    records = load["record"].to_numpy()
    order = np.argsort(buckets.astype(np.min_scalar_type(buckets.max())), kind="stable")
    bucket_offsets = run_offsets(buckets[order])
    content = from_byte_buffer(records[order], bucket_offsets * records.itemsize).cast(
        pa.binary()
    )
    return pa.record_batch(
        {
            "bucket": buckets[order[bucket_offsets[:-1]]].astype(np.int32),
            "content": content,
        }
    )


def _unpack(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a bucket's records into keys and values, in ascending key order."""
    buffers = [to_byte_buffer(batch["content"])[0] for batch in batches]
    records = np.concatenate([np.zeros(0, np.uint8), *buffers]).view(np.uint64)
    records.sort()
    return records >> _HALF_BITS, records & _LOWER_HALF_MASK
