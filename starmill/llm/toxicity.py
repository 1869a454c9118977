"""Toxicity classification with multiple-instance learning: sentence scores are learned from document labels.

A sentence's score is a logistic function of its terms. A document is toxic if any of its sentences is, so its score
is the noisy-OR of the sentence scores. Training on document labels alone therefore also locates the toxic sentences.
There is no built-in word list; terms are words and word prefixes, in any language that the labels cover.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.arrays import (
    lengths_to_offsets,
    map_slices,
    find_hashes,
    hash_spans,
    sequence_indices,
    run_offsets,
    segment_unique,
    to_struct_lists,
    to_struct_array,
    iter_text_slices,
)
from starmill.llm.documents import deduplicate_labels
from starmill.llm.words import (
    gram_hashes,
    is_space,
    encode_lines,
    split_words,
    tokenize_by_mask,
)
from starmill.sources.scratch import short_lived_tables

# Lengths, in bytes, of the word prefixes that are also used as terms, so the model generalises to rarer word forms.
_STEM_BYTES = (4, 5, 6, 7)
_SIGNATURE_WORDS = 5
_BAG_OF_TERMS_SCHEMA = "label int, found array<struct<sentence: int, term: int>>"

# The baseline log-odds of a sentence, and the initial weight of a significant term.
_BIAS = -7.0
_INITIAL_WEIGHT = 10.0
# Spurious correlations grow with the sample, so a significant term needs a likelihood ratio of this much per document.
_LOG_LIKELIHOOD_RATIO_THRESHOLD = 7
# Penalty per unit of weight for terms that are not significant.
_L1_PENALTY = 0.2
_NUM_ITERATIONS = 150
_LEARNING_RATE = 0.25


class ToxicityModel(NamedTuple):
    """Sorted term hashes, their weights, and the leak probability that a document is toxic regardless of its terms."""

    terms: np.ndarray
    weights: np.ndarray
    leak: float


class _Sentences(NamedTuple):
    """Sentences with their `text` index and byte range in `data`. `holders` is the sentence index of each of `terms`."""

    data: np.ndarray
    text_starts: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    terms: np.ndarray
    holders: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    max_documents: int = 30_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Train a model on at most `max_documents` labelled documents, sampled by a hash of `doc_id`.

    Rows without a label or without words are ignored, and most duplicates and near-duplicates count once. Weights are
    fitted for the `max_terms` terms most associated with label 1. Without labels, the model scores everything near 0.
    """
    with short_lived_tables(docs.sparkSession) as materialize:
        doc_labels = materialize(
            deduplicate_labels(labels, column).join(
                docs.select("doc_id"), "doc_id", "left_semi"
            )
        )
        labelled_docs = docs.select("doc_id", "text").join(
            F.broadcast(_sample_ids_by_hash(doc_labels, max_documents)), "doc_id"
        )
        sample_df = materialize(_drop_near_duplicates(labelled_docs))
        doc_count, toxic_count = sample_df.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        terms, llr = _select_candidate_terms(
            sample_df, (toxic_count + 0.5) / (doc_count + 1), max_terms
        )
        bags = sample_df.mapInArrow(
            partial(_build_term_bags, terms=terms), _BAG_OF_TERMS_SCHEMA
        )
        bags = (
            bags.groupBy("label", "found").count().orderBy("label", "found").toArrow()
        )
    weights, leak = _fit_noisy_or(
        bags, llr - np.log1p(_LOG_LIKELIHOOD_RATIO_THRESHOLD * doc_count)
    )
    return ToxicityModel(terms[weights > 0], weights[weights > 0], leak)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add each document's `score`, `predicted` (1 at or above `threshold`) and `offending` sentences.

    `offending` lists the sentences whose own score reaches the threshold, with `start` and `end` in code points. A
    null or empty text has none and gets the minimum possible score.
    """
    scored_df = docs.withColumn("offending", _toxicity_column(model, threshold))
    score = F.col("offending.score")
    return scored_df.withColumns(
        {
            "score": score,
            "predicted": (score >= threshold).cast("int"),
            "offending": F.col("offending.sentences"),
        }
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return docs.filter(_toxicity_column(model, threshold).score < threshold)


def _toxicity_column(model: ToxicityModel, threshold: float) -> Column:
    @F.arrow_udf(
        "score double, sentences array<struct<start: long, end: long, score: double>>"
    )
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        return map_slices(
            partial(_score_texts, model=model, threshold=threshold), texts
        )

    return toxicity_udf("text")


def _score_texts(texts: pa.Array, model: ToxicityModel, threshold: float) -> pa.Array:
    sentences = _split_sentences(texts)
    sentence_idx, term_idx = _find_known_terms(sentences, model.terms)
    scored_idx, instance_idx = np.unique(sentence_idx, return_inverse=True)
    hazards = np.logaddexp(
        0, _BIAS + np.bincount(instance_idx, model.weights[term_idx])
    )
    scores = 1 - (1 - model.leak) * np.exp(
        -np.bincount(sentences.text[scored_idx], hazards, len(texts))
    )

    probs = -np.expm1(-hazards)
    toxic_idx = scored_idx[probs >= threshold]
    probs = probs[probs >= threshold]
    continuation_offsets = np.flatnonzero(sentences.data & 0xC0 == 0x80)
    text_idx = sentences.text[toxic_idx]
    text_start, start, end = (
        offsets - np.searchsorted(continuation_offsets, offsets)
        for offsets in (
            sentences.text_starts[text_idx],
            sentences.starts[toxic_idx],
            sentences.ends[toxic_idx],
        )
    )
    bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    return to_struct_array(
        score=scores,
        sentences=to_struct_lists(
            bounds, start=start - text_start, end=end - text_start, score=probs
        ),
    )


def _split_sentences(texts: pa.Array) -> _Sentences:
    """Split texts into sentences and hash their terms. A sentence ends at a line feed, or at `.?!` before whitespace."""
    data, bounds = encode_lines(pc.utf8_lower(texts))
    words = tokenize_by_mask(data, bounds, _is_alphanumeric(data))
    is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    breaks = np.flatnonzero(
        (data == ord("\n")) | (is_space(data) & np.roll(is_terminator, 1))
    )
    next_break = np.searchsorted(breaks, words.starts)
    sentence_bounds = run_offsets(next_break)
    first_words = sentence_bounds[:-1]
    sentence_idx = sequence_indices(sentence_bounds)
    lengths = words.ends - words.starts

    hashes = np.zeros((len(lengths), len(_STEM_BYTES) + 1), np.uint64)
    hashes[:, 0] = words.hashes()
    for col_idx, prefix_len in enumerate(_STEM_BYTES, start=1):
        long_words = np.flatnonzero(lengths > prefix_len)
        hashes[long_words, col_idx] = ~hash_spans(
            data, words.starts[long_words], np.full(len(long_words), prefix_len)
        )
    nonzero_idx = np.flatnonzero(hashes)
    text_idx = sequence_indices(words.bounds)[first_words]
    starts = words.starts[first_words]
    ends = breaks[next_break[first_words]]
    return _Sentences(
        data,
        bounds,
        text_idx,
        starts,
        ends,
        hashes.ravel()[nonzero_idx],
        sentence_idx[nonzero_idx // hashes.shape[1]],
    )


def _is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of alphanumeric bytes in lowercase UTF-8. All non-ASCII counts, except U+0080-BF and U+2000-2FFF."""
    mask = (
        ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
        | (data >= 0x80)
    )
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return mask


def _find_known_terms(
    sentences: _Sentences, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (sentence index, term index) pairs for occurrences of `terms`."""
    matches, term_idx = find_hashes(sentences.terms, terms)
    return np.divmod(
        np.unique(sentences.holders[matches] * len(terms) + term_idx),
        max(len(terms), 1),
    )


def _sample_ids_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return the rows with the lowest id hashes, pre-filtering to about twice `max_rows` before sorting."""
    hash_fraction = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / 2.0**63
    return (
        df.filter(hash_fraction * df.count() < 2 * max_rows)
        .orderBy(hash_fraction, "doc_id")
        .limit(max_rows)
    )


def _drop_near_duplicates(labelled_docs: DataFrame) -> DataFrame:
    """Keep one text per label and MinHash value, so words of a heavily duplicated document do not look predictive."""

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        hashes = words.hashes()
        spans = zip(words.bounds, words.bounds[1:])
        doc_shingles = (
            gram_hashes(hashes[start:end], min(max(end - start, 1), _SIGNATURE_WORDS))
            for start, end in spans
        )
        return pa.array(
            [
                shingles.view(np.int64).min() if len(shingles) else None
                for shingles in doc_shingles
            ],
            pa.int64(),
        )

    @F.arrow_udf("long")
    def minhash_udf(texts: pa.Array) -> pa.Array:
        return map_slices(compute_minhashes, texts)

    hashed_df = labelled_docs.filter(F.col("text").rlike(r"\S")).select(
        "label", "text", minhash_udf("text").alias("family")
    )
    return (
        hashed_df.groupBy("label", "family")
        .agg(F.min("text").alias("text"))
        .drop("family")
    )


def _select_candidate_terms(
    sample_df: DataFrame, toxic_prior: float, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top terms that occur mostly in toxic documents, with their log-likelihood ratio (LLR) against the prior."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            sentences = _split_sentences(batch["text"])
            bounds = np.searchsorted(
                sentences.text[sentences.holders], np.arange(len(batch) + 1)
            )
            terms, bounds = segment_unique(sentences.terms.view(np.int64), bounds)
            occurrences = pa.table(
                {
                    "term": terms,
                    "label": batch["label"].to_numpy()[sequence_indices(bounds)],
                }
            )
            partial_counts = occurrences.group_by("term", use_threads=False).aggregate(
                [("label", "count"), ("label", "sum")]
            )
            yield from partial_counts.to_batches()

    counts = sample_df.mapInArrow(
        count_terms, "term long, label_count long, label_sum long"
    ).groupBy("term")
    counts = counts.agg(
        F.sum("label_count").alias("documents"), F.sum("label_sum").alias("toxic")
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("documents") - F.col("toxic")
    llr = sum(
        count * F.zeroifnull(F.log(count / F.col("documents") / prior))
        for count, prior in ((toxic_count, toxic_prior), (clean_count, 1 - toxic_prior))
    )
    candidates = counts.filter(
        (toxic_count > clean_count) & (toxic_count > toxic_prior * F.col("documents"))
    )
    top_terms = (
        candidates.select("term", llr.alias("evidence"))
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
    )
    terms, llr = (values.to_numpy() for values in top_terms.toArrow().columns)
    order = np.argsort(terms.view(np.uint64))
    return terms.view(np.uint64)[order], llr[order]


def _build_term_bags(
    batches: Iterable[pa.RecordBatch], terms: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Encode each document as its label and the candidate terms in each of its sentences."""
    for batch in iter_text_slices(batches):
        sentences = _split_sentences(batch["text"])
        sentence_idx, term_idx = _find_known_terms(sentences, terms)
        bounds = np.searchsorted(
            sentences.text[sentence_idx], np.arange(len(batch) + 1)
        )
        instance_idx = sequence_indices(run_offsets(sentence_idx))
        idx_in_bag = (
            instance_idx - instance_idx[bounds[sequence_indices(bounds)]]
        ).astype(np.int32)
        bag_terms = to_struct_lists(
            bounds, sentence=idx_in_bag, term=term_idx.astype(np.int32)
        )
        yield pa.record_batch({"label": batch["label"], "found": bag_terms})


def _fit_noisy_or(bags: pa.Table, llr_margin: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the term weights and leak probability, maximising the label likelihood by projected gradient ascent.

    Weights are non-negative, since no term should make a sentence less toxic. An adaptive lasso penalty removes terms
    that only co-occur with predictive ones. It decays with `llr_margin`, a term's LLR above the significance threshold.
    """
    bag_terms = bags["found"].combine_chunks()
    sentence_idx, term_idx = (
        field.to_numpy() for field in bag_terms.flatten().flatten()
    )
    bag_idx = sequence_indices(lengths_to_offsets(bag_terms.value_lengths().to_numpy()))
    instance_bounds = run_offsets(bag_idx, sentence_idx)
    instance_idx = sequence_indices(instance_bounds)
    bag_idx = bag_idx[instance_bounds[:-1]]
    labels = bags["label"].to_numpy()
    counts = bags["count"].to_numpy()

    penalty_factor = np.exp(-np.logaddexp(0, llr_margin))
    weights = _INITIAL_WEIGHT * (penalty_factor < 0.5)
    mean_sq_gradient = np.zeros(len(llr_margin))
    leak = 0.01
    for _ in range(_NUM_ITERATIONS):
        hazards = np.logaddexp(0, _BIAS + np.bincount(instance_idx, weights[term_idx]))
        probs = 1 - (1 - leak) * np.exp(-np.bincount(bag_idx, hazards, len(labels)))
        logit_gradient = (counts * (labels / probs - 1))[bag_idx] * -np.expm1(-hazards)
        gradient = (
            np.bincount(term_idx, logit_gradient[instance_idx], len(weights))
            - _L1_PENALTY * penalty_factor
        )
        mean_sq_gradient = 0.9 * mean_sq_gradient + 0.1 * gradient**2
        weights = np.maximum(
            weights + _LEARNING_RATE * gradient / (np.sqrt(mean_sq_gradient) + 0.01), 0
        )
        leak = min(
            (np.sum(counts * labels * leak / probs) + 0.01) / (counts.sum() + 1), 0.25
        )
    return weights, float(leak)
