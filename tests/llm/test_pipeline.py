"""Test that each corpus pipeline stage removes exactly the content it targets."""

import random

import corpus_pipeline
from tests.llm.support import find_changed_columns, prose, add_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(frame, folder, documents=(), labels=(), benchmark=()):
    frame(documents, DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    frame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    frame(benchmark, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_affects_only_its_target_documents(spark, frame, tmp_path):
    rng = random.Random(0)
    texts, benchmark_item = {n: " ".join(prose(rng, 60)) for n in range(300)}, " ".join(
        prose(rng, 15)
    )
    # The insult and the email address are synthetic.
    texts |= {n: f"{texts[n]}. You grobnik!" for n in range(50)}
    texts |= {
        300: texts[60],
        301: f"{texts[61]} again",
        302: f"Quiz: {benchmark_item}",
        303: "Ask jo@example.org.",
    }
    texts |= {304: None, 305: ""}
    documents = [
        (n, text, None, [None, "a", "a", "a"][n % 4], len(text or ""))
        for n, text in texts.items()
    ]
    folder = write_corpus(
        frame,
        tmp_path,
        documents,
        [(n, 1, int(n < 50)) for n in range(10, 250)],
        [(1, benchmark_item)],
    )

    docs_df, dropped_ids_by_stage = (
        add_conflicting_columns(frame(documents, DOCUMENTS_SCHEMA)),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        previous_df, docs_df = docs_df, spark.read.parquet(f"{folder}/{name}")
        dropped_ids_by_stage[name] = sorted(
            row.doc_id
            for row in previous_df.select("doc_id")
            .subtract(docs_df.select("doc_id"))
            .collect()
        )
        assert name == "mixing" or (
            docs_df.dtypes == previous_df.dtypes and not find_changed_columns(docs_df)
        )
    assert list(dropped_ids_by_stage.values()) == [
        list(range(50)),
        [300, 301],
        [302],
        [],
        [],
    ]

    mixed_rows = docs_df.orderBy("slot").collect()
    assert {
        (row.text, row.n_chars) for row in mixed_rows if row.text != texts[row.doc_id]
    } == {("Ask [EMAIL].", 12)}
    small_source_rows = [row for row in mixed_rows if row.source is None]
    assert (
        abs(
            len(small_source_rows)
            - small_source_rows[0].target_weight * len(mixed_rows)
        )
        < 1
        and small_source_rows[0].target_weight > 0.3
    )


def test_empty_corpus_produces_empty_mixture(spark, frame, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(frame, tmp_path)).count() == 0
