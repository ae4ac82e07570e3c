"""Synthetic text generators and DataFrame helpers for the corpus tests."""

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from wireloom.runtime import create_local_dataframe

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
FUNCTION_WORDS = ("the", "of", "and", "to", "in", "is")


def generate_words(seed, n_words):
    """Generate random words, about a quarter of which are function words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.27
            else "".join(rng.choices("abcdefghiklmnoprstuéß", k=rng.randint(3, 9)))
        )
        for _ in range(n_words)
    ]


def generate_sentence(seed, n_words):
    return " ".join(generate_words(seed, n_words))


def apply_random_edits(words, seed, n_edits):
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    rng, words = random.Random(seed), list(words)
    for i in range(n_edits):
        index = rng.randrange(len(words))
        new_word = f"edit{seed}x{i}"
        words[index : index + 1] = rng.choice(
            [[new_word], [], [words[index], new_word]]
        ) or ([new_word] if index == 0 else [])
    return words


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame with ``doc_id`` and ``text`` columns."""
    return create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's, plus two whose names need quoting."""
    return df.withColumns(
        dict.fromkeys(["extra.column", "back`tick", *names], F.lit("mine"))
    )


def read_sample_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def reference_components(nodes, edges):
    """Map each node to its connected component using iterative label propagation."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels


def get_executed_plans(spark):
    """Return the physical plans of the session's recent queries, keyed by execution ID."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(120)
    )
    execution_iter = map(executions.apply, range(executions.size()))
    return {
        execution.executionId(): execution.physicalPlanDescription()
        for execution in execution_iter
    }


def assert_no_python_workers(spark, build_df):
    """Assert that no final or intermediate plan uses Python workers, cross or nested loop joins."""
    previous_plans = get_executed_plans(spark)
    build_df().write.format("noop").mode("append").save()
    plans = [
        plan
        for execution_id, plan in get_executed_plans(spark).items()
        if execution_id not in previous_plans
    ]
    assert plans and not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans)
    )
