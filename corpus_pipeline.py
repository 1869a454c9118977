"""Build a training mixture from raw documents: filter, deduplicate, decontaminate, redact and interleave.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///mixture

Each stage takes the session, the previous stage's output, and the corpus directory that contains its labels or
benchmark. Every stage except the last preserves the input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starmill.llm.corpus import read_table, read_training_labels
from starmill.llm.decontamination import drop_contaminated
from starmill.llm.jaccard import drop_near_duplicates
from starmill.llm.mixing import mix_sources, compute_temperature_shares
from starmill.llm.pii.detector import fit_detector, redact_pii
from starmill.llm.pii.examples import generate_synthetic_examples
from starmill.llm.toxicity import drop_toxic, fit_toxicity
from starmill.session import build_session
from starmill.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the corpus labels. Null and empty texts are kept."""
    return drop_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Texts without words are always kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as "[EMAIL]" and update `n_chars`. No rows are dropped."""
    return redact_pii(docs, fit_detector(generate_synthetic_examples(docs)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a `slot` in a sequence that balances the sources. Small sources are oversampled."""
    return mix_sources(docs, compute_temperature_shares(docs)).orderBy(
        "slot", "position"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the corpus documents, materializing intermediate results to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus folder into a training mixture."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the mixture")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
