"""Detect benchmark passages in documents using winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

The minimum k-gram hash in each sliding window is kept as a fingerprint, so two texts that share a full window of
words also share a fingerprint. Documents are joined to benchmark items on fingerprint, and each candidate match is
extended to its surrounding windows and compared word for word, so there are no false negatives or false positives.

Uses only built-in Spark functions. Documents are not shuffled; only the windows around candidate matches are.
"""

import string
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.documents import document_key
from starmill.llm.expressions import bind, elements, indices
from starmill.operators.joins import lookup
from starmill.sources.scratch import materialize

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Long documents are split into overlapping chunks, each with this many windows.
_WINDOWS_PER_CHUNK = 256
# Items shorter than a window are fingerprinted on their first 1, 3 or 6 words, to limit the fingerprint variants.
_SHORT_GUARANTEE_THRESHOLDS = (1, 3, 6)
# Fingerprints are joined on this many bits, which bounds the broadcast at 2**24 integers for any benchmark.
_JOIN_BITS = 24


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `spans` and `item_ids` for each input row (see `find_benchmark_hits`).

    Documents without hits, including null or empty ones, get an `n_hit` of 0 and empty arrays.
    """
    n_words = F.zeroifnull(F.regexp_count("text", F.lit(_WORD_PATTERN))).cast("long")
    word_counts = docs.select(
        document_key(docs).alias("document"), n_words.alias("n_words")
    )
    return word_counts.join(
        find_benchmark_hits(docs, benchmark, window), "document", "left"
    ).select(
        "document.doc_id",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the documents matched by `find_benchmark_hits`, leaving the other rows unchanged."""
    hits = find_benchmark_hits(docs, benchmark, window)
    return docs.join(hits, document_key(docs) == hits["document"], "left_anti")


def find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find each `document` that shares `window` consecutive words with a benchmark item (`item_id`, `text`).

    Matching ignores ASCII case. A shorter item matches if all its words occur consecutively, and an item with no words
    never matches. `spans` holds the maximal runs of matched words as word index ranges, `n_hit` counts those words,
    and `item_ids` lists the distinct items in ascending order. An item with a null ID produces hits but is not listed.
    """
    items = benchmark.select("item_id", _tokenize("text").alias("words")).filter(
        F.size("words") > 0
    )
    item_windows = materialize(_build_item_windows(items, window))
    lengths = [
        row.length for row in item_windows.select("length").distinct().collect()
    ] or [window]

    chunks = _winnow_chunks(docs, window, lengths)
    fingerprints = chunks.withColumn(
        "fingerprint", F.explode_outer(F.array_distinct("minima"))
    )
    benchmark_keys = item_windows.select(
        _join_key("fingerprint").alias("wanted")
    ).distinct()
    seeds = fingerprints.join(
        F.broadcast(benchmark_keys),
        _join_key("fingerprint") == F.col("wanted"),
        "left_semi",
    )
    matches = lookup(
        _extend_seeds(seeds), item_windows, ["fingerprint", "length", "phrase"], "inner"
    )

    occurrences = F.collect_set(F.struct("first", "length")).alias("occurrences")
    doc_matches = matches.groupBy("document").agg(
        occurrences, F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    hit_positions = F.flatten(
        F.transform(
            "occurrences",
            lambda span: F.sequence(span.first, span.first + span.length - 1),
        )
    )
    hits = doc_matches.withColumn("hit", F.sort_array(F.array_distinct(hit_positions)))
    n_hit = F.size("hit").cast("long").alias("n_hit")
    return materialize(
        hits.select(
            "document",
            n_hit,
            _consecutive_ranges(F.col("hit")).alias("spans"),
            "item_ids",
        )
    )


def _tokenize(text: str) -> Column:
    return F.regexp_extract_all(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase),
        F.lit(_WORD_PATTERN),
        0,
    )


def _guarantee_thresholds(window: int) -> list[int]:
    """Return the winnowing guarantee thresholds (words covered by a fingerprint) in descending order."""
    return [
        window,
        *(
            threshold
            for threshold in reversed(_SHORT_GUARANTEE_THRESHOLDS)
            if threshold < window
        ),
    ]


def _sliding_min_hashes(words: Column, threshold: int) -> Column:
    """Return the minimum k-gram hash within the next `threshold` words, for each position."""
    gram_size = (threshold + 1) // 2
    num_grams = threshold - gram_size + 1
    hashes = F.transform(
        indices(F.size(words) - gram_size + 1),
        lambda i: F.xxhash64(*(words[i + j] for j in range(gram_size))),
    )

    def compute_minima(values: Column) -> Column:
        return F.transform(
            indices(F.size(values) - num_grams + 1),
            lambda i: F.least(*(values[i + j] for j in range(num_grams))),
        )

    return bind(hashes, compute_minima) if num_grams > 1 else hashes


def _join_key(fingerprint_col: str) -> Column:
    return F.col(fingerprint_col).bitwiseAND(2**_JOIN_BITS - 1)


def _build_item_windows(items: DataFrame, window: int) -> DataFrame:
    """Return the distinct windows of each item, with their `length`, `fingerprint` and space-joined `phrase`."""
    words = F.col("words")
    starts = indices(F.greatest(F.size(words) - window + 1, F.lit(1)))
    windows = F.array_distinct(
        F.transform(starts, lambda start: elements(words, start, window))
    )
    fingerprint = F.coalesce(
        *(
            F.get(_sliding_min_hashes(words, threshold), 0)
            for threshold in _guarantee_thresholds(window)
        )
    )
    return items.select("item_id", F.explode(windows).alias("words")).select(
        "item_id",
        F.size(words).alias("length"),
        fingerprint.alias("fingerprint"),
        F.array_join(words, " ").alias("phrase"),
    )


def _winnow_chunks(docs: DataFrame, window: int, lengths: Iterable[int]) -> DataFrame:
    """Split documents into chunks (`offset`, `words`), with one row of `minima` per threshold needed for `lengths`."""

    def split_into_chunks(words: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            return F.struct(
                start.alias("offset"),
                elements(words, start, _WINDOWS_PER_CHUNK + window - 1).alias("words"),
            )

        return F.transform(indices(F.size(words), _WINDOWS_PER_CHUNK), build_chunk)

    lengths_by_threshold = defaultdict(list)
    for length in sorted(lengths):
        lengths_by_threshold[
            next(
                threshold
                for threshold in _guarantee_thresholds(window)
                if threshold <= length
            )
        ].append(length)
    variants = [
        F.struct(
            _sliding_min_hashes(F.col("words"), threshold).alias("minima"),
            F.lit(phrase_lengths).alias("lengths"),
        )
        for threshold, phrase_lengths in lengths_by_threshold.items()
    ]
    texts = docs.select(document_key(docs).alias("document"), "text")
    return texts.select(
        "document", F.inline(bind(_tokenize("text"), split_into_chunks))
    ).select("*", F.inline(F.array(*variants)))


def _extend_seeds(seeds: DataFrame) -> DataFrame:
    """Return the candidate phrases starting at each window whose minimum hash equals the seed's fingerprint."""
    window_starts = indices(F.least(F.size("minima"), F.lit(_WINDOWS_PER_CHUNK)))
    matching_starts = F.filter(
        window_starts, lambda i: F.col("minima")[i] == F.col("fingerprint")
    )

    def build_phrases(start: Column) -> Column:
        def build_phrase(length: Column) -> Column:
            phrase = F.array_join(elements(F.col("words"), start, length), " ")
            return F.struct(
                (F.col("offset") + start).alias("first"),
                length.alias("length"),
                phrase.alias("phrase"),
            )

        return F.transform("lengths", build_phrase)

    return seeds.select(
        "document",
        "fingerprint",
        F.inline(F.flatten(F.transform(matching_starts, build_phrases))),
    )


def _consecutive_ranges(positions: Column) -> Column:
    """Collapse sorted, distinct positions into half-open ranges [`first`, `end`)."""
    run_starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("first"), (last + 1).alias("end")),
    )
