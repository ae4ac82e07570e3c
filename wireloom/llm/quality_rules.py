"""Quality rules with cutoffs calibrated to bound the false rejection rate, in pure Spark SQL.

Implements "learn then test" (Angelopoulos et al., 2021). A third of the labelled documents are used
to tune a cutoff for each rule. The good documents among the rest form the holdout set: in each
stratum, all cutoffs are relaxed by the smallest common margin that passes an exact binomial test.
Rejections never increase with the margin, so this is fixed-sequence testing and needs no
multiple-testing correction. A Bonferroni correction splits the error probability across strata.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wireloom.llm.labels import get_unanimous_labels
from wireloom.llm.storage import store
from wireloom.llm.text_statistics import compute_ratio, compute_text_counts
from wireloom.operators.joins import lookup_join
from wireloom.runtime import collect_bounded

# Each rule rejects a document if the named ratio, rounded up to a whole percent, exceeds a cutoff.
RULES = (
    "symbol_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "duplicate_line_share",
    "duplicate_word_share",
)
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# When tuning cutoffs, rejecting one good document costs as much as accepting this many bad ones.
GOOD_WEIGHT = 3


def _fails_base_rules(counts: Column) -> Column:
    is_repetitive = 100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
    return (counts.n_words < MIN_WORDS) | is_repetitive


def _rule_percent(counts: Column, rule: str) -> Column:
    return F.ceil(100 * compute_ratio(counts, rule))


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact ``P(X <= successes)`` using the regularised incomplete beta function."""
    beta_method = F.lit("org.apache.commons.math3.special.Beta"), F.lit(
        "regularizedBeta"
    )
    shape_params = (trials - successes).cast("double"), (successes + 1).cast("double")
    lower_tail = F.reflect(*beta_method, F.lit(1.0 - probability), *shape_params).cast(
        "double"
    )
    return F.when(successes < trials, lower_tail).otherwise(1.0)


def _suggest_cutoffs(tuning_df: DataFrame) -> dict[str, int]:
    """Return the best cutoff for each rule with positive gain, preferring the highest on ties."""
    rule_percents = [
        F.struct(
            F.lit(rule).alias("rule"),
            _rule_percent(F.col("counts"), rule).alias("percent"),
        )
        for rule in RULES
    ]
    descending_window = Window.partitionBy("rule").orderBy(F.desc("percent"))
    best_cutoffs_df = (
        tuning_df.select(F.inline(F.array(*rule_percents)), "is_good")
        .groupBy("rule", "percent")
        .agg(F.expr(f"sum(if(is_good, -{GOOD_WEIGHT}, 1)) AS gain"))
        .withColumn("gain", F.sum("gain").over(descending_window))
        # The cutoff is midway between the lowest rejected percent and the next lower one observed.
        .withColumn("next", F.lead("percent", default=0).over(descending_window))
        .filter("gain > 0 AND percent > 0")
        .groupBy("rule")
        .agg(F.expr("max_by((percent + next) DIV 2, struct(gain, percent))"))
    )
    return dict(sorted(collect_bounded(best_cutoffs_df, len(RULES), "rules")))


def calibrate_cutoffs(
    labelled_df: DataFrame, max_false_rejection: float, error_probability: float
) -> DataFrame:
    """Calibrate ``cutoffs`` from rows with ``doc_id``, ``stratum``, ``counts`` and ``is_good``.

    Returns one row per stratum that has enough good documents to pass the binomial test, with the
    holdout set's ``n_good`` and ``n_rejected`` and the test's ``p_value``.
    """
    is_tuning = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    initial_cutoffs = _suggest_cutoffs(labelled_df.filter(is_tuning))
    excesses = [
        _rule_percent(F.col("counts"), rule) - cutoff
        for rule, cutoff in initial_cutoffs.items()
    ]
    required_margin = F.array_max(F.array(F.lit(0), *excesses)).alias("margin")
    holdout_df = labelled_df.filter(~is_tuning & F.col("is_good"))
    margin_counts_df = store(holdout_df.groupBy("stratum", required_margin).count())
    n_strata = max(margin_counts_df.select("stratum").distinct().count(), 1)

    stratum_window = Window.partitionBy("stratum")
    n_passed = F.sum("count").over(stratum_window.orderBy("margin"))
    p_value = binomial_cdf(F.col("n_rejected"), F.col("n_good"), max_false_rejection)
    cutoffs = [
        (F.col("margin") + initial_cutoffs.get(rule, 100)).alias(rule) for rule in RULES
    ]
    return (
        margin_counts_df.withColumn("n_good", F.sum("count").over(stratum_window))
        .withColumn("n_rejected", F.col("n_good") - n_passed)
        .withColumn("p_value", p_value)
        .filter(F.col("p_value") <= error_probability / n_strata)
        .withColumn("rank", F.row_number().over(stratum_window.orderBy("margin")))
        .filter("rank = 1")
        .select(
            "stratum",
            "n_good",
            "n_rejected",
            "p_value",
            F.struct(*cutoffs).alias("cutoffs"),
        )
    )


def apply_quality_rules(
    documents_df: DataFrame,
    labels_df: DataFrame,
    strata_cols: Sequence[str] = ("lang",),
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
) -> DataFrame:
    """Return ``doc_id``, text counts, ``base_failed``, ``failed_rules`` and ``kept`` for each row.

    The fixed base rules reject very short texts (including null and empty ones) and highly
    repetitive texts. Of the good documents (``labels_df.quality`` is 1) that pass them, the
    calibrated rules reject at most ``max_false_rejection`` in all strata simultaneously, with
    probability at least ``1 - error_probability``. This assumes that the labelled documents are an
    independent sample.

    A stratum with too few labels for the guarantee uses only the base rules. Null is treated as its
    own stratum, and a ratio equal to its cutoff passes. Null or conflicting labels and labels
    without an id are ignored. Duplicate rows are all evaluated, but count once in calibration.
    Other columns are ignored, and empty input gives empty output.
    """
    stratum = F.to_json(F.struct(*strata_cols)).alias("stratum")
    counts_df = store(
        documents_df.select(
            "doc_id", stratum, compute_text_counts("text").alias("counts")
        )
    )
    counts_df = counts_df.withColumn("base_failed", _fails_base_rules(F.col("counts")))
    base_passed_df = counts_df.filter("NOT base_failed").distinct()
    labelled_df = store(base_passed_df.join(get_unanimous_labels(labels_df), "doc_id"))
    cutoffs_df = store(
        calibrate_cutoffs(labelled_df, max_false_rejection, error_probability)
    )

    rule_failures = [
        F.when(_rule_percent(F.col("counts"), r) > F.col("cutoffs")[r], r)
        for r in RULES
    ]
    return (
        lookup_join(counts_df, cutoffs_df, ["stratum"], "left")
        .withColumn("failed_rules", F.array_compact(F.array(*rule_failures)))
        .select("doc_id", "counts.*", "base_failed", "failed_rules")
        .withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))
    )
