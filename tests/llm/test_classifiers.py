"""Test the quality and toxicity classifiers, including their accuracy on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmill.llm.corpus import is_held_out, read_table
from starmill.llm.quality import (
    STATISTICS,
    FourierFeatureMap,
    compute_document_statistics,
    fit_quality,
    fit_isotonic_curve,
    score_quality,
)
from starmill.llm.queries import quality_scores, toxicity_scores
from starmill.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    DOCS_SCHEMA,
    find_changed_columns,
    prose,
    add_conflicting_columns,
)
from tests.support import to_multiset, get_data_folder

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (None, "no id"),
    (4, "twice"),
    (4, "twice"),
    (5, "Calm words. " * 150_000),
]


@pytest.mark.parametrize(
    ("query", "label", "recall"),
    [(quality_scores, "quality", 0.97), (toxicity_scores, "toxic", 0.88)],
)
def test_held_out_recall_per_class(spark, query, label, recall):
    folder = get_data_folder("sf0.1")
    scored_df = (
        query(spark, folder)
        .filter("held_out")
        .join(read_table(spark, folder, "labels"), "doc_id")
    )
    recall_by_class = dict(
        scored_df.groupBy(label)
        .agg(F.avg((F.col("predicted") == F.col(label)).cast("int")))
        .collect()
    )
    assert recall_by_class[0] > 0.97 and recall_by_class[1] > recall


@pytest.mark.parametrize("query", [quality_scores, toxicity_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, query):
    folder = get_data_folder("sf0.001")
    flipped_labels = {
        name: F.when(is_held_out(), 1 - F.col(name)).otherwise(F.col(name))
        for name in ("quality", "toxic")
    }
    read_table(spark, folder, "labels").withColumns(flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = read_table(spark, folder, "documents").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(query(spark, str(tmp_path))) == to_multiset(query(spark, folder))


def test_model_trained_on_document_labels_locates_toxic_sentence(frame):
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(400):
        sentences = [prose(rng, 8, vocabulary=300) for _ in range(6)]
        if doc_id % 5 == 0:
            # Insert a synthetic insult with varying suffixes.
            rng.choice(sentences).insert(
                3, rng.choice(["grobnik", "grobniks", "grobnish"])
            )
        rows.append((doc_id, ". ".join(map(" ".join, sentences))))
        labels.append((doc_id, None, int(doc_id % 5 == 0)))
    model = fit_toxicity(frame(rows, DOCS_SCHEMA), frame(labels, LABELS_SCHEMA))

    text = "Fine 𝄞 start. " * 20_000 + "You “GROBNIKER”, you!\nFine end."
    docs_df = add_conflicting_columns(frame([(0, text), *EDGE_CASE_ROWS], DOCS_SCHEMA))
    [toxic_row] = score_toxicity(docs_df, model).filter("predicted = 1").collect()
    assert [
        text[sentence.start : sentence.end] for sentence in toxic_row.offending
    ] == ["You “GROBNIKER”, you!"]
    filtered_df = drop_toxic(docs_df, model)
    assert (
        to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(EDGE_CASE_ROWS)
        and find_changed_columns(filtered_df) == set()
    )


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
)
@pytest.mark.parametrize(
    "labels",
    [[], [(1, 0, 1), (2, None, None), (4, 1, 0), (4, 0, 1), (None, 1, 1), (5, 1, 0)]],
)
def test_scoring_handles_edge_case_rows_and_labels(frame, fit, score, labels):
    docs_df = add_conflicting_columns(frame(EDGE_CASE_ROWS, DOCS_SCHEMA))
    scored_df = score(docs_df, fit(docs_df, frame(labels, LABELS_SCHEMA)))
    scores = [row.score for row in scored_df.select("score").collect()]
    assert (
        len(scores) == len(EDGE_CASE_ROWS)
        and all(0 <= value <= 1 for value in scores)
        and scores[0] == scores[1]
    )
    assert find_changed_columns(scored_df) <= {"score", "offending"}


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
)
def test_empty_table(frame, fit, score):
    docs_df = frame([], DOCS_SCHEMA)
    assert score(docs_df, fit(docs_df, frame([(1, 1, 1)], LABELS_SCHEMA))).count() == 0


def test_document_statistics_for_short_and_null_text():
    [null_stats, text_stats] = compute_document_statistics(
        pa.array([None, "Go go go 42 |\nGo go go 42 |"])
    )
    expected_ratios = [2 / 27, 4 / 27, 0, 2 / 27, 1, 0.2, 0.2, 0.4, 5 / 8, 0.5]
    assert text_stats.tolist() == pytest.approx(
        [*np.log1p([10, 2.7, 5]), *expected_ratios]
    )
    assert null_stats.tolist() == [0] * len(STATISTICS)


def test_fourier_features_approximate_the_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((20, 3))
    features = FourierFeatureMap(np.zeros(3), rng.standard_normal((3, 4_000)))(points)[
        :, :-1
    ]
    assert np.allclose(
        features @ features.T,
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2),
        atol=0.05,
    )


def test_isotonic_calibration_pools_adjacent_violators():
    scores, probabilities = fit_isotonic_curve(
        [(0.0, 2, 0), (0.2, 1, 1), (0.6, 3, 1), (0.9, 4, 4)]
    )
    assert scores.tolist() == pytest.approx(
        [0, 0.5, 0.9]
    ) and probabilities.tolist() == [0, 0.5, 1]
