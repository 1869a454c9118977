"""Exact substring deduplication against earlier documents, using super-k-mer partitioning.

A window's minimiser is the smallest hash of its word trigrams. Identical windows have the same minimiser, and adjacent
windows usually do too. Each run of windows with the same minimiser (a super-k-mer) is shuffled to that minimiser's
bucket as a single string. This shuffles each word about three times, compared with thirteen for separate windows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.arrays import (
    from_byte_buffer,
    lengths_to_offsets,
    map_slices,
    to_byte_buffer,
    find_hashes,
    mix64,
    sequence_indices,
    concat_ranges,
    run_offsets,
    sliding_min,
    to_struct_array,
    segment_sums,
    iter_text_slices,
)
from starmill.llm.buckets import (
    PACKED_RECORDS_SCHEMA,
    BucketLayout,
    PackedShuffle,
    plan_bucket_layout,
    releasing_shuffles,
)
from starmill.llm.documents import document_key, unique_column_name, with_text
from starmill.llm.words import (
    Words,
    gram_hashes,
    is_space,
    encode_lines,
    split_words,
    tokenize_by_mask,
)
from starmill.sources.scratch import materialize

_MINIMISER_WORDS = 3
# Each bucket is sorted in this many independent shards to limit task memory usage.
_NUM_SHARDS = 32


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, windows_per_bucket: int = 1_500_000
) -> DataFrame:
    """Remove the passages found by `find_repeated_passages`, adding `n_words` (before removal) and `n_removed`.

    Each word is removed along with its trailing whitespace; everything else is unchanged. A null text stays null.
    """
    duplicates = find_repeated_passages(docs, window, windows_per_bucket)
    temp_name = unique_column_name(docs, "cut")
    duplicates = duplicates.select(F.struct("document", "passages").alias(temp_name))
    joined = docs.join(
        duplicates, document_key(docs) == F.col(temp_name).document, "left"
    )

    @F.arrow_udf("text string, n_words long, n_removed long")
    def remove_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
        return map_slices(_remove_passages, texts, passages)

    result = F.col(temp_name)
    deduplicated = joined.withColumn(
        temp_name, remove_passages("text", result.passages)
    )
    with_counts = deduplicated.withColumns(
        {"n_words": result.n_words, "n_removed": result.n_removed}
    )
    return with_text(with_counts, F.when(F.isnotnull("text"), result.text)).drop(
        temp_name
    )


def find_repeated_passages(
    docs: DataFrame, window: int = 13, windows_per_bucket: int = 1_500_000
) -> DataFrame:
    """Return each `document` that repeats earlier text, with its duplicate `passages` as word ranges that may overlap.

    Words are split on ASCII whitespace and compared byte for byte. A passage consists of windows of `window` words
    that also occur in a document with a smaller `doc_id`, so a document never matches itself, its duplicate rows or
    other rows with the same ID. Documents with a null ID, null text or too few words are excluded from matching.
    """
    texts = (
        docs.select(document_key(docs).alias("key"), "text")
        .select("key.*", "text")
        .dropna()
    )
    with releasing_shuffles(docs.sparkSession):
        layout = plan_bucket_layout(
            texts,
            lambda sample: _compute_minimisers(split_words(sample), window)[2],
            windows_per_bucket,
        )
        shuffle = PackedShuffle(
            ["doc_id", "text_hash", "first", "windows", "lane"],
            partial(_resolve_duplicate_runs, layout=layout),
        )

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return shuffle.pack(
                _build_super_kmers(chunk, window, layout)
                for chunk in iter_text_slices(batches)
            )

        def find_duplicates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _find_duplicates_in_bucket(shuffle.unpack(batches), window)

        # A run's bucket depends on the other runs in its batch. Sort so that a retried task builds the same batches.
        packed_runs = texts.sortWithinPartitions("doc_id", "text_hash").mapInArrow(
            pack_partition, PACKED_RECORDS_SCHEMA
        )
        duplicates = layout.deliver(
            packed_runs,
            find_duplicates,
            "doc_id long, text_hash long, first long, end long",
        )
        passages = F.collect_set(F.struct("first", "end")).alias("passages")
        return materialize(
            duplicates.groupBy(F.struct("doc_id", "text_hash").alias("document")).agg(
                passages
            )
        )


def _window_positions(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and first word index of every window."""
    counts = np.maximum(words.counts() - window + 1, 0)
    return sequence_indices(lengths_to_offsets(counts)), concat_ranges(
        words.bounds[:-1], counts
    )


def _compute_minimisers(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, first word index and rehashed minimiser of every window."""
    ngram_size = min(_MINIMISER_WORDS, window)
    text_indices, first = _window_positions(words, window)
    return (
        text_indices,
        first,
        mix64(
            sliding_min(
                gram_hashes(words.hashes(), ngram_size), window - ngram_size + 1
            )[first]
        ),
    )


def _join_word_runs(words: Words, first: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Join each run of words into a string, with one space after each word."""
    keep_mask = ~is_space(words.data)
    normalised = words.data.copy()
    keep_mask[words.ends], normalised[words.ends] = True, ord(" ")
    word_strings = from_byte_buffer(
        normalised[keep_mask], lengths_to_offsets(words.ends - words.starts + 1)
    )
    data, bounds = to_byte_buffer(word_strings.take(concat_ranges(first, counts)))
    return from_byte_buffer(data, bounds[lengths_to_offsets(counts)])


def _build_super_kmers(
    docs: pa.RecordBatch, window: int, layout: BucketLayout
) -> pa.Table:
    """Build one record per run of windows. Windows with a hot minimiser are bucketed by their own hash to avoid skew."""
    keys = np.stack([docs["doc_id"].to_numpy(), docs["text_hash"].to_numpy()], axis=1)
    keys, distinct_indices = np.unique(keys, axis=0, return_index=True)
    words = split_words(docs["text"].take(distinct_indices))
    text_indices, first, shuffle_keys = _compute_minimisers(words, window)
    hot_indices, _ = find_hashes(shuffle_keys, layout.hot)
    if len(hot_indices):
        shuffle_keys[hot_indices] = gram_hashes(words.hashes(), window)[
            first[hot_indices]
        ]

    offsets = run_offsets(text_indices, shuffle_keys)
    text_indices = text_indices[offsets[:-1]]
    first = first[offsets[:-1]]
    shuffle_keys = shuffle_keys[offsets[:-1]]
    n_windows = np.diff(offsets)
    return pa.table(
        {
            "bucket": layout.bucket_of(shuffle_keys),
            "doc_id": keys[text_indices, 0],
            "text_hash": keys[text_indices, 1],
            "first": first - words.bounds[text_indices],
            "windows": n_windows,
            "lane": (shuffle_keys % _NUM_SHARDS).view(np.int64),
            "payload": _join_word_runs(words, first, n_windows + window - 1),
        }
    )


def _is_duplicate(strings: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the strings that also occur with a smaller document ID."""
    codes = strings.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(strings), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _resolve_duplicate_runs(runs: pa.Table, layout: BucketLayout) -> pa.Table:
    """Clear the payload of later copies of a whole run. They are known duplicates, so any bucket can handle them."""
    payload = runs["payload"].combine_chunks()
    is_resolved = _is_duplicate(payload, runs["doc_id"].to_numpy())
    doc_buckets = layout.bucket_of(mix64(runs["doc_id"].to_numpy().view(np.uint64)))
    updates = {
        "payload": pc.if_else(is_resolved, b"", payload),
        "bucket": pc.if_else(is_resolved, doc_buckets, runs["bucket"]),
    }
    return pa.table({name: updates.get(name, runs[name]) for name in runs.column_names})


def _find_duplicates_in_bucket(
    tables: Iterator[pa.Table], window: int
) -> Iterator[pa.RecordBatch]:
    unresolved = []
    for runs in tables:
        has_payload = pc.binary_length(runs["payload"]).to_numpy() > 0
        resolved = runs.filter(~has_payload)
        yield _build_passages(resolved, 0, resolved["windows"].to_numpy() + window - 1)
        unresolved.append(runs.filter(has_payload))
    for shard in range(_NUM_SHARDS if unresolved else 0):
        runs = pa.concat_tables(
            table.filter(table["lane"].to_numpy() == shard) for table in unresolved
        )
        if len(runs) > 1:
            yield _find_duplicate_windows(runs, window)


def _find_duplicate_windows(runs: pa.Table, window: int) -> pa.RecordBatch:
    """Group windows by sorting on their hash, then verify cross-document matches by comparing the words."""
    words = split_words(runs["payload"].combine_chunks())
    run_indices, first = _window_positions(words, window)
    hashes = gram_hashes(words.hashes(), window)[first]
    doc_ids = runs["doc_id"].to_numpy()[run_indices]
    order = np.argsort(hashes)
    group_offsets = run_offsets(hashes[order])
    sorted_doc_ids = doc_ids[order]
    is_shared = np.minimum.reduceat(
        sorted_doc_ids, group_offsets[:-1]
    ) < np.maximum.reduceat(sorted_doc_ids, group_offsets[:-1])
    candidates = np.sort(order[np.repeat(is_shared, np.diff(group_offsets))])

    duplicates = candidates[
        _is_duplicate(
            _join_word_runs(words, first[candidates], np.full(len(candidates), window)),
            doc_ids[candidates],
        )
    ]
    passage_offsets = run_offsets(
        run_indices[duplicates], duplicates - np.arange(len(duplicates))
    )
    first_windows = duplicates[passage_offsets[:-1]]
    word_offsets = first[first_windows] - words.bounds[run_indices[first_windows]]
    return _build_passages(
        runs.drop_columns("payload").take(run_indices[first_windows]),
        word_offsets,
        np.diff(passage_offsets) + window - 1,
    )


def _build_passages(
    runs: pa.Table, word_offsets: np.ndarray | int, lengths: np.ndarray
) -> pa.RecordBatch:
    first = runs["first"].to_numpy() + word_offsets
    key_columns = {name: runs[name].to_numpy() for name in ("doc_id", "text_hash")}
    return pa.record_batch({**key_columns, "first": first, "end": first + lengths})


def _remove_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    data, bounds = encode_lines(texts)
    words = tokenize_by_mask(data, bounds, ~is_space(data))
    offsets = np.repeat(
        words.bounds[:-1], passages.value_lengths().fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(offsets + boundary.to_numpy(), minlength=len(words.starts) + 1)
        for boundary in passages.flatten().flatten()
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    terminator_positions = bounds[1:] - 1
    next_starts = np.minimum(
        np.append(words.starts, len(data))[1:],
        terminator_positions[sequence_indices(words.bounds)],
    )
    removed_lengths = np.where(is_removed, next_starts - words.starts, 0)
    keep_mask = np.ones(len(data), bool)
    keep_mask[terminator_positions] = keep_mask[
        concat_ranges(words.starts[is_removed], removed_lengths[is_removed])
    ] = False
    cleaned_texts = from_byte_buffer(
        data[keep_mask],
        lengths_to_offsets(
            np.diff(bounds) - 1 - segment_sums(removed_lengths, words.bounds)
        ),
    )
    return to_struct_array(
        text=cleaned_texts.cast(pa.binary()).view(pa.string()),
        n_words=words.counts(),
        n_removed=segment_sums(is_removed, words.bounds),
    )
