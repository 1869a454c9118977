"""Report queries that run each operator on a full corpus folder with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm.corpus import is_held_out, read_table, read_training_labels
from starmill.llm.decontamination import compute_benchmark_overlap
from starmill.llm.extraction import extract_main_text
from starmill.llm.jaccard import similarity_classes
from starmill.llm.mixing import mix_sources, compute_temperature_shares
from starmill.llm.pii.candidates import RULE_PATTERNS
from starmill.llm.pii.detector import find_pii, fit_detector
from starmill.llm.pii.examples import generate_synthetic_examples
from starmill.llm.quality import fit_quality, score_quality
from starmill.llm.substrings import remove_repeated_passages
from starmill.llm.toxicity import fit_toxicity, score_toxicity


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents and report word counts and a hash of the remaining words."""
    deduplicated = remove_repeated_passages(_read_texts(spark, folder))
    normalised_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, from a model trained without the held-out labels."""
    docs = _read_texts(spark, folder)
    scored = score_quality(docs, fit_quality(docs, read_training_labels(spark, folder)))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and toxic spans, from a model trained without the held-out labels."""
    docs = _read_texts(spark, folder)
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, folder))
    )
    sentence_spans = F.transform(
        "offending", lambda sentence: F.concat_ws(":", sentence.start, sentence.end)
    )
    offending = F.array_join(sentence_spans, ",").alias("offending_sentences")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", offending
    )


def build_source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Assign all documents to slots in a stream that rebalances the sources by oversampling the small ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source")
    return mix_sources(docs, compute_temperature_shares(docs))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page and the path of its container element."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars", "content_path")


def report_pii_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a hash of the rule matches."""
    docs = _read_texts(spark, folder)
    docs_with_spans = find_pii(docs, fit_detector(generate_synthetic_examples(docs)))
    rule_matches = F.filter("spans", lambda span: span.certain)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return docs_with_spans.select(
        "doc_id",
        *(count_spans(rule.kind) for rule in RULE_PATTERNS),
        F.sha2(format_spans(rule_matches), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster (five-word shingles, Jaccard 0.75) and its number of links."""
    return similarity_classes(_read_texts(spark, folder))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by ten-word windows of benchmark items, and hash the matching item IDs."""
    overlap = compute_benchmark_overlap(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
