"""Exact Jaccard similarity self-join on word shingle sets, using prefix trees.

1. Deduplicate documents by shingle set. A cheap upper bound on the number of shared shingles filters out sets that
   cannot match any other set, which removes most of a typical corpus.
2. Count shingles across the remaining sets and sort them by ascending frequency. Shingles unique to one set cannot
   be in an intersection, so only their count is kept. Sets with the same remaining shingles and size, such as
   pages that differ only in a serial number, are equivalent ("twins") and are merged into one row.
3. Block by prefix, since similar sets share a prefix shingle. Each shingle has a leader among the sets containing it.
   Using leaders as blocking keys assigns a set to two or three blocks instead of one per prefix shingle.
4. Partition large blocks into tiles of bounded size and join each tile by traversing a trie.
5. Emit link counts and one edge per set from each tile, rather than all pairs, and compute connected components.

Shingles are compared by 64-bit hash, and whole sets by 64-bit hash and size.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.aggregates import total
from starmill.llm.arrays import (
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
    find_hashes,
    mix64,
    sequence_indices,
    concat_ranges,
    run_offsets,
    segment_unique,
    to_struct_lists,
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
from starmill.llm.documents import document_key, unique_column_name
from starmill.llm.prefix_tree import PrefixTreeJoin, is_similar
from starmill.llm.screening import count_repeated_hashes, digest_to_tag
from starmill.llm.words import gram_hashes, split_words
from starmill.operators.components import connected_components
from starmill.operators.joins import lookup, flag_known_keys
from starmill.session import shuffle_partitions
from starmill.sources.scratch import Materializer, materialize, short_lived_tables

_SET_KEY = ["digest", "n_shingles"]
_EQUIVALENCE_KEY = ["shared_digest", "n_shingles"]
_DOCUMENT_TYPE = "struct<doc_id: long, text_hash: long>"
_NODE_TYPE = f"struct<lacks_id: boolean, document: {_DOCUMENT_TYPE}>"
_ORDERED_SETS_SCHEMA = "digest long, n_shingles long, shared_digest long, shared array<struct<rank: long, shingle: long>>"

# A shingle's rank packs its set frequency into the high bits, followed by this many bits of its leader's digest.
_LEADER_BITS = 40
_LEADER_MASK = 2**_LEADER_BITS - 1
_MAX_COUNT = 2**22
# Hot shingles are spread across buckets to avoid skew. They sort last and share a single leader.
_HOT_RANK = (_MAX_COUNT + 1) << _LEADER_BITS
# Fixed overhead added to each set's shingle count when sizing tiles.
_SET_WEIGHT = 128
# Join cost is quadratic in tile size, so cap all but small tiles at this multiple of the average task weight.
_TILE_IMBALANCE = 4
_SMALL_TILE_SIZE = 65_536
# Size in bits of the hash filter that selects texts without a shuffle. False positives only cost time.
_SIEVE_BITS = 2**25


def similarity_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    shingles_per_bucket: int = 2_000_000,
    shingles_per_tile: int = 1_500_000,
) -> DataFrame:
    """Cluster similar documents, returning `doc_id`, `n_shingles`, `component_id` and `n_links` for each input row.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than `shingle_words` words produces
    one shingle. Two rows are linked if their Jaccard similarity is at least `percent` percent, so duplicate rows
    link to each other; null or empty texts have no links. `n_links` is the number of directly linked rows.
    `component_id` is the minimum id in the connected component, and is null only if all of its ids are null.
    """
    clusters = _cluster_documents(
        docs, shingle_words, percent, shingles_per_bucket, shingles_per_tile
    )
    return clusters.select(
        "document.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    shingles_per_bucket: int = 2_000_000,
    shingles_per_tile: int = 1_500_000,
) -> DataFrame:
    """Keep the row with the lowest id in each `similarity_classes` cluster, breaking ties by text hash."""
    clusters = _cluster_documents(
        docs, shingle_words, percent, shingles_per_bucket, shingles_per_tile
    )
    key_col = unique_column_name(docs, "key")
    row_num_col = unique_column_name(docs, "copy")
    duplicate_keys = clusters.filter(F.col("document") != F.col("first")).select(
        F.col("document").alias(key_col)
    )
    keyed = docs.withColumn(key_col, document_key(docs))
    deduped = keyed.withColumn(
        row_num_col, F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    ).filter(F.col(row_num_col) == 1)
    return deduped.join(duplicate_keys.distinct(), key_col, "left_anti").drop(
        key_col, row_num_col
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, percent: int, per_bucket: int, per_tile: int
) -> DataFrame:
    """Return each row's `document`, `n_shingles` and `n_links`, with its component's representative as `first`."""
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be between 1 and 100, not {percent}")
    with releasing_shuffles(docs.sparkSession), short_lived_tables(
        docs.sparkSession
    ) as store:
        layout = _plan_layout(docs, shingle_words, per_bucket)
        members = materialize(_members(docs, shingle_words, layout))
        node = F.min(
            F.struct(F.isnull("document.doc_id").alias("lacks_id"), "document")
        ).alias("node")
        counts = [F.count("*").alias("copies"), F.max("n_hot").alias("n_hot")]
        sets = store(
            members.filter(F.col("n_shingles") > 0).groupBy(_SET_KEY).agg(node, *counts)
        )
        prefiltered = store(
            _prefilter_texts(docs, sets, shingle_words, percent, layout)
        )
        candidates = store(
            _ordered_sets(prefiltered, shingle_words, percent, per_bucket).join(
                sets, _SET_KEY
            )
        )
        merged_sets = store(_merge_equivalent_sets(candidates, percent))
        links = store(_join_within_tiles(_tiles(merged_sets, per_tile, store), percent))
        linked = sets.join(
            _assign_components(candidates, merged_sets, links), _SET_KEY, "left"
        ).select(
            *_SET_KEY,
            F.coalesce("component", "node").document.alias("first"),
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        )
        clusters = materialize(linked.filter(F.col("n_links") > 0))
    cluster_columns = {
        "first": F.coalesce("first", "document"),
        "n_links": F.zeroifnull("n_links"),
    }
    return members.join(clusters, _SET_KEY, "left").withColumns(cluster_columns)


def _shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and their offsets. Short texts are padded with blank words."""
    words = split_words(pc.ascii_lower(texts))
    word_counts = words.counts()
    offsets = lengths_to_offsets(np.maximum(word_counts, size))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = words.hashes()
    shingle_counts = np.where(word_counts > 0, np.diff(offsets) - size + 1, 0)
    return segment_unique(
        gram_hashes(padded, size)[concat_ranges(offsets[:-1], shingle_counts)],
        lengths_to_offsets(shingle_counts),
    )


def _plan_layout(docs: DataFrame, size: int, per_bucket: int) -> BucketLayout:
    return plan_bucket_layout(
        docs, lambda texts: _shingle_sets(texts, size)[0], per_bucket
    )


def _members(docs: DataFrame, size: int, layout: BucketLayout) -> DataFrame:
    """Return each row's shingle set key and hot shingle count."""

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            shingles, offsets = _shingle_sets(batch["text"], size)
            hot_indices, _ = find_hashes(shingles, layout.hot)
            counts = {
                "n_shingles": np.diff(offsets),
                "n_hot": np.diff(np.searchsorted(hot_indices, offsets)),
            }
            digests = segment_sums(shingles, offsets).view(np.int64)
            yield pa.record_batch(
                {"document": batch["document"], "digest": digests, **counts}
            )

    texts = docs.select(document_key(docs).alias("document"), "text")
    return texts.mapInArrow(
        fingerprint_batches,
        f"document {_DOCUMENT_TYPE}, digest long, n_shingles long, n_hot long",
    )


def _prefilter_texts(
    docs: DataFrame, sets: DataFrame, size: int, percent: int, layout: BucketLayout
) -> DataFrame:
    """Return a `text` for every candidate set. To match, a set must share at least `percent` of its shingles."""
    repeated = count_repeated_hashes(
        docs, lambda texts: _shingle_sets(texts, size), layout
    )
    with_counts = sets.withColumn("tag", digest_to_tag("digest")).join(
        repeated, "tag", "left"
    )
    candidates = with_counts.filter(
        100 * (F.zeroifnull("repeated") + F.col("n_hot"))
        >= percent * F.col("n_shingles")
    )

    def hash_to_slot(document: Column | str) -> Column:
        return F.pmod(F.xxhash64(document), F.lit(_SIEVE_BITS)).alias("slot")

    texts = docs.select(hash_to_slot(document_key(docs)), "text")
    candidate_slots = candidates.select(hash_to_slot("node.document"))
    return (
        flag_known_keys(texts, candidate_slots, "slot", "passes", bounded=True)
        .filter("passes")
        .select("text")
    )


def _ordered_sets(
    docs: DataFrame, size: int, percent: int, per_bucket: int
) -> DataFrame:
    """Return the candidate sets with their `shared` shingles in global rank order."""
    layout = _plan_layout(docs, size, per_bucket)
    posting_shuffle = PackedShuffle(_SET_KEY, _deduplicate_postings)
    fragment_shuffle = PackedShuffle(_SET_KEY)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return posting_shuffle.pack(
            _build_postings(batch, size, layout) for batch in iter_text_slices(batches)
        )

    def rank_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tables := list(posting_shuffle.unpack(batches)):
            yield from fragment_shuffle.pack(
                [
                    _rank_shared_shingles(
                        _deduplicate_postings(pa.concat_tables(tables)), layout
                    )
                ]
            )

    def assemble_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tables := list(fragment_shuffle.unpack(batches)):
            yield _build_candidate_sets(pa.concat_tables(tables), percent)

    ranked = layout.deliver(
        docs.select("text").mapInArrow(emit_postings, PACKED_RECORDS_SCHEMA),
        rank_shingles,
        PACKED_RECORDS_SCHEMA,
    )
    return layout.deliver(ranked, assemble_sets, _ORDERED_SETS_SCHEMA)


def _build_postings(docs: pa.RecordBatch, size: int, layout: BucketLayout) -> pa.Table:
    """Partition each set's shingles by bucket. Hot shingles are salted with the set digest to avoid skew."""
    shingles, offsets = _shingle_sets(docs["text"], size)
    digests = segment_sums(shingles, offsets)
    set_indices = sequence_indices(offsets)
    partition_keys = shingles.copy()
    hot_indices, _ = find_hashes(shingles, layout.hot)
    partition_keys[hot_indices] = mix64(
        shingles[hot_indices] + digests[set_indices[hot_indices]]
    )
    buckets = layout.bucket_of(partition_keys)
    runs = run_offsets(set_indices, buckets)
    return pa.table(
        {
            "bucket": buckets[runs[:-1]],
            "digest": digests.view(np.int64)[set_indices[runs[:-1]]],
            "n_shingles": np.diff(offsets)[set_indices[runs[:-1]]],
            "payload": from_byte_buffer(shingles, runs * shingles.itemsize),
        }
    )


def _deduplicate_postings(postings: pa.Table) -> pa.Table:
    """Drop duplicate postings. Payloads are cast to 32-bit offsets, which Arrow groups several times faster."""
    downcast = postings.drop_columns("payload").append_column(
        "payload", postings["payload"].cast(pa.binary())
    )
    return downcast.group_by(downcast.column_names, use_threads=False).aggregate([])


def _rank_shared_shingles(postings: pa.Table, layout: BucketLayout) -> pa.Table:
    """Rank the hot or shared shingles in one bucket's postings and re-bucket them by set digest."""
    data, byte_offsets = to_byte_buffer(postings["payload"].combine_chunks())
    shingles = data.view(np.uint64)
    offsets = byte_offsets // 8
    digests = postings["digest"].to_numpy()

    order = np.argsort(shingles)
    counts = np.diff(run_offsets(shingles[order]))
    order = order[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    leaders = np.minimum.reduceat(
        np.repeat(digests & _LEADER_MASK, np.diff(offsets))[order],
        lengths_to_offsets(counts)[:-1],
    )
    ranks = np.zeros(len(shingles), np.int64)
    ranks[order] = np.repeat(
        np.minimum(counts, _MAX_COUNT) << _LEADER_BITS | leaders, counts
    )
    ranks[find_hashes(shingles, layout.hot)[0]] = _HOT_RANK

    shared = np.flatnonzero(ranks)
    shared_offsets = np.searchsorted(shared, offsets)
    fragments = {
        "bucket": layout.bucket_of(digests.view(np.uint64)),
        **{name: postings[name] for name in _SET_KEY},
        "payload": from_byte_buffer(
            np.column_stack([ranks[shared], shingles[shared].view(np.int64)]).ravel(),
            shared_offsets * 16,
        ),
    }
    return pa.table(fragments).filter(np.diff(shared_offsets) > 0)


def _build_candidate_sets(fragments: pa.Table, percent: int) -> pa.RecordBatch:
    """Reassemble each set in global rank order, keeping only sets that share enough shingles to match."""
    fragments = fragments.sort_by([(name, "ascending") for name in _SET_KEY])
    digests, sizes = (fragments[name].to_numpy() for name in _SET_KEY)
    data, byte_offsets = to_byte_buffer(fragments["payload"].combine_chunks())
    runs = run_offsets(digests, sizes)
    offsets = byte_offsets[runs] // 16
    digests = digests[runs[:-1]]
    sizes = sizes[runs[:-1]]

    is_candidate = 100 * np.diff(offsets) >= percent * sizes
    ranks, shingles = (
        data.view(np.int64).reshape(-1, 2)[np.repeat(is_candidate, np.diff(offsets))].T
    )
    offsets = lengths_to_offsets(np.diff(offsets)[is_candidate])
    order = np.lexsort([shingles, ranks, sequence_indices(offsets)])
    shared = to_struct_lists(offsets, rank=ranks[order], shingle=shingles[order])
    return pa.record_batch(
        {
            "digest": digests[is_candidate],
            "n_shingles": sizes[is_candidate],
            "shared_digest": segment_sums(shingles, offsets),
            "shared": shared,
        }
    )


def _merge_equivalent_sets(candidates: DataFrame, percent: int) -> DataFrame:
    """Merge equivalent sets into one row, adding their `blocks` and whether they match each other (`are_linked`)."""
    aggregations = [
        F.min("node").alias("node"),
        F.sum("copies").alias("copies"),
        F.any_value("shared").alias("shared"),
    ]
    size = F.col("n_shingles")
    n_shared = F.size("shared").cast("long")
    prefix = F.slice(
        "shared",
        1,
        (n_shared - F.expr(f"(n_shingles * {percent} + 99) div 100") + 1).cast("int"),
    )
    derived_columns = {
        "are_linked": is_similar(n_shared, size, size, percent),
        "blocks": F.array_distinct(
            F.transform(prefix, lambda entry: entry.rank.bitwiseAND(_LEADER_MASK))
        ),
        "weight": n_shared + _SET_WEIGHT,
    }
    return (
        candidates.groupBy(_EQUIVALENCE_KEY)
        .agg(*aggregations)
        .withColumns(derived_columns)
    )


def _tiles(twins: DataFrame, per_tile: int, store: Materializer) -> DataFrame:
    """Hash-partition each block into slices and replicate each set to every tile (slice pair) containing its slice."""
    block_members = twins.withColumn("block", F.explode("blocks")).drop("blocks")
    block_sizes = block_members.groupBy("block").agg(
        F.count("*").alias("sets"), F.sum("weight").alias("weight")
    )
    block_sizes = store(block_sizes.filter(F.col("sets") > 1))
    task_weight = block_sizes.agg(total("weight")).first()[0] / shuffle_partitions(
        twins.sparkSession
    )
    slice_weight = (
        min(per_tile, max(_TILE_IMBALANCE * task_weight, _SMALL_TILE_SIZE)) / 2
    )
    n_slices = F.least(F.ceil(F.col("weight") / slice_weight), F.col("sets")).alias(
        "slices"
    )
    sliced = lookup(
        block_members, block_sizes.select("block", n_slices), "block", "inner"
    )
    sliced = sliced.withColumn(
        "slice", F.pmod(F.xxhash64(*_EQUIVALENCE_KEY), F.col("slices"))
    )
    paired = sliced.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    return paired.select(
        "block",
        *_tile_key("slice", "other"),
        "slice",
        "node",
        "copies",
        "n_shingles",
        "shared",
    )


def _tile_key(left_col: str, right_col: str) -> list[Column]:
    return [
        F.least(left_col, right_col).alias("stored"),
        F.greatest(left_col, right_col).alias("probing"),
    ]


def _join_within_tiles(tiles: DataFrame, percent: int) -> DataFrame:
    """Return the matched row count (`links`) and local component `root` for each set with matches in a tile."""

    def join_tile(tile: pa.Table) -> pa.Table:
        copies = tile["copies"].to_numpy()
        slices = tile["slice"].to_numpy()
        sides = [
            np.flatnonzero(slices == tile[side][0].as_py())
            for side in ("stored", "probing")
        ]
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for set_index, matches in _build_prefix_tree(tile, percent).partners(*sides):
            link_counts[set_index] += copies[matches].sum()
            link_counts[matches] += copies[set_index]
            merge_mask = np.zeros(len(tile), bool)
            merge_mask[roots[matches]] = True
            roots[merge_mask[roots]] = roots[set_index]
        return pa.table(
            {
                "node": tile["node"],
                "root": tile["node"].take(roots),
                "links": link_counts,
            }
        ).filter(link_counts > 0)

    return tiles.groupBy("block", "stored", "probing").applyInArrow(
        join_tile, f"node {_NODE_TYPE}, root {_NODE_TYPE}, links long"
    )


def _build_prefix_tree(tile: pa.Table, percent: int) -> PrefixTreeJoin:
    """Build a prefix tree join over the shingles shared within a tile, assigning ids in global rank order."""
    shared = tile["shared"].combine_chunks()
    ranks, shingles = (field.to_numpy() for field in shared.flatten().flatten())
    _, first_indices, inverse, counts = np.unique(
        shingles, return_index=True, return_inverse=True, return_counts=True
    )
    common = np.flatnonzero(counts > 1)
    common = common[np.argsort(ranks[first_indices[common]], kind="stable")]
    shingle_ids = np.full(len(counts), -1)
    shingle_ids[common] = np.arange(len(common))

    common_positions = np.flatnonzero(shingle_ids[inverse] >= 0)
    offsets = np.searchsorted(
        common_positions, lengths_to_offsets(shared.value_lengths().to_numpy())
    )
    owned_by_block = (
        ranks[first_indices[common]] & _LEADER_MASK == tile["block"][0].as_py()
    )
    return PrefixTreeJoin(
        shingle_ids[inverse[common_positions]],
        offsets,
        tile["n_shingles"].to_numpy(),
        owned_by_block,
        percent,
    )


def _assign_components(
    candidates: DataFrame, twins: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each linked set with its `component` and its number of `links` to rows of other sets."""
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = twins.join(link_counts, "node", "left").join(
        connected_components(links.select("node", "root")), "node", "left"
    )
    components = components.filter(F.col("are_linked") | F.isnotnull("links")).select(
        *_EQUIVALENCE_KEY,
        F.coalesce("component", "node").alias("component"),
        F.zeroifnull("links").alias("links"),
        F.when(F.col("are_linked"), F.col("copies")).alias("twin_rows"),
    )
    total_links = F.col("links") + F.zeroifnull(F.col("twin_rows") - F.col("copies"))
    return lookup(candidates, components, _EQUIVALENCE_KEY, "inner").select(
        *_SET_KEY, "component", total_links.alias("links")
    )
