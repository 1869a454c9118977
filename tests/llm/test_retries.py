"""Test that task retries do not change the results of operators that shuffle their own records."""

import random

import pytest
from pyspark import TaskContext

from starmill.llm.jaccard import similarity_classes
from starmill.llm.substrings import remove_repeated_passages
from tests.llm.support import DOCS_SCHEMA, apply_random_edits, prose
from tests.support import to_multiset


@pytest.mark.parametrize("operator", [remove_repeated_passages, similarity_classes])
def test_results_are_unchanged_when_input_tasks_are_retried(frame, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    rng = random.Random(0)
    originals = [prose(rng, 80) for _ in range(10)]
    docs_df = frame(
        [
            (n, " ".join(apply_random_edits(rng, originals[n % 10], 1)))
            for n in range(40)
        ],
        DOCS_SCHEMA,
    ).repartition(3)
    assert to_multiset(
        operator(docs_df.mapInArrow(fail_first_attempt, DOCS_SCHEMA))
    ) == to_multiset(operator(docs_df))
