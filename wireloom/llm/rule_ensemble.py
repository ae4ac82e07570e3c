"""An interpretable rule-based quality classifier (RuleFit: Friedman and Popescu, 2008).

Every path from the root of a shallow tree is a conjunction of conditions on text statistics. Lasso
logistic regression selects a few of these rules, which compile to one Spark column expression.
"""

from __future__ import annotations

import math
import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wireloom.llm.columns import let
from wireloom.llm.labels import get_unanimous_labels
from wireloom.llm.storage import store
from wireloom.llm.text_statistics import RATIOS, compute_ratio, compute_text_counts
from wireloom.operators.joins import lookup_join
from wireloom.runtime import materialize

FEATURE_NAMES = ("n_words", *RATIOS)
TREE_BRANCH_PATTERN = re.compile(
    r"^  ( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


def _get_statistic(counts: Column, name: str) -> Column:
    return (
        compute_ratio(counts, name) if name in RATIOS else counts[name].cast("double")
    )


class Condition(NamedTuple):
    """A threshold comparison on a text statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, value: Column) -> Column:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def compile_rules(rules: Collection[Rule], counts: Column) -> Column:
    """Build an array of 0/1 indicators for the rules a ``compute_text_counts`` struct matches."""
    features = {name: _get_statistic(counts, name) for name in FEATURE_NAMES}
    predicates = {c: c.holds(features[c.statistic]) for c in set().union(*rules)}
    return F.array(*(reduce(and_, map(predicates.get, rule)) for rule in rules)).cast(
        "array<double>"
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds of good quality are the intercept plus the matching rules' weights."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good quality. Null is scored as empty text."""

        def log_odds(counts: Column) -> Column:
            weights = F.lit(list(self.weights.values())).cast("array<double>")
            terms = F.zip_with(
                compile_rules(self.weights, counts), weights, lambda x, w: x * w
            )
            return F.aggregate(
                terms, F.lit(self.intercept), lambda acc, term: acc + term
            )

        return 1 / (1 + F.exp(-let(compute_text_counts(text), log_odds)))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.3f} always", *lines])


def extract_tree_paths(debug_string: str) -> Iterator[Rule]:
    """Parse an MLlib tree's debug string and yield the path to each node as a rule.

    Only the tightest condition for each statistic and comparison direction is kept.
    """
    path: list[Condition] = []
    for indent, feature_idx, comparison, threshold in TREE_BRANCH_PATTERN.findall(
        debug_string
    ):
        path[len(indent) :] = [
            Condition(
                FEATURE_NAMES[int(feature_idx)], comparison == ">", float(threshold)
            )
        ]
        yield tuple(sorted({condition[:2]: condition for condition in path}.values()))


def _sample_training_data(
    documents_df: DataFrame, labels_df: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    unanimous_df = get_unanimous_labels(labels_df).selectExpr(
        "doc_id", "double(is_good) AS label"
    )
    matched_df = unanimous_df.join(documents_df.select("doc_id").distinct(), "doc_id")
    sampled_df = store(
        matched_df.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(max_rows)
    )
    labelled_df = lookup_join(
        documents_df.select("doc_id", "text"), sampled_df, ["doc_id"]
    )
    counts_df = labelled_df.select(
        "doc_id", "label", compute_text_counts("text").alias("counts")
    )
    # Sort so that the forest's random sampling does not depend on the input partitioning.
    return materialize(
        store(counts_df).distinct().orderBy("doc_id", "counts").limit(max_rows)
    )


def fit_rule_ensemble(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = 50_000,
    n_trees: int = 20,
    depth: int = 3,
    l1_penalty: float = 0.002,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a model that predicts ``labels_df.quality`` from each document's ``text``.

    Trains on at most ``max_rows`` labelled documents, sampled by a hash of ``doc_id``. A higher
    ``l1_penalty`` selects fewer rules. Null, conflicting and unmatched labels are ignored, and
    duplicate rows count once. If no document is labelled bad, every text scores 1; if all are,
    every text scores 0.
    """
    train_df = _sample_training_data(documents_df, labels_df, max_rows, seed)
    n_good, n_bad = train_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not n_good or not n_bad:
        return RuleEnsemble(-math.inf if n_bad else math.inf, {})

    counts = F.col("counts")
    features = array_to_vector(
        F.array(*(_get_statistic(counts, name) for name in FEATURE_NAMES))
    )
    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=depth, maxBins=128, seed=seed
    )
    forest_model = forest.fit(train_df.select("label", features.alias("features")))
    rules = sorted(
        {
            rule
            for tree in forest_model.trees
            for rule in extract_tree_paths(tree.toDebugString)
        }
    )
    if not rules:
        return RuleEnsemble(math.log(n_good / n_bad), {})

    rule_indicators = compile_rules(rules, counts).alias("fired")
    pattern_counts_df = (
        train_df.select("label", rule_indicators).groupBy("label", "fired").count()
    )
    pattern_counts_df = materialize(
        pattern_counts_df.orderBy("fired", "label").limit(max_rows)
    )
    lasso = LogisticRegression(
        regParam=l1_penalty,
        elasticNetParam=1.0,
        standardization=False,
        weightCol="count",
        tol=1e-5,
    )
    lasso_model = lasso.fit(
        pattern_counts_df.withColumn("features", array_to_vector("fired"))
    )
    weights = zip(rules, lasso_model.coefficients.toArray().tolist(), strict=True)
    return RuleEnsemble(
        lasso_model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def classify_quality(
    documents_df: DataFrame, model: RuleEnsemble, threshold: float = 0.7
) -> DataFrame:
    """Add a ``score`` for each ``text``, and ``predicted`` (1 if ``score >= threshold``, else 0).

    This is a projection, with no shuffle or Python UDF. Null and empty texts are scored with all
    statistics equal to 0. All rows and other columns are preserved, but existing ``score`` and
    ``predicted`` columns are replaced.
    """
    scored_df = documents_df.withColumn("score", model.score("text"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
