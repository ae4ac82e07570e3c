"""Physical plan tests: row-wise operators scan their input once and do not shuffle."""

import re

import pytest

from wireloom.llm.chat_windows import format_chat_windows
from wireloom.llm.decontamination import find_contamination
from wireloom.llm.html_text import extract_main_text
from wireloom.llm.licenses import scan_licenses
from wireloom.llm.rule_ensemble import Condition, RuleEnsemble, classify_quality


@pytest.fixture
def table(spark, tiny_dir):
    return lambda name: spark.read.parquet(f"{tiny_dir}/{name}.parquet")


@pytest.fixture
def costly_steps(capsys):
    def get_expensive_operators(df):
        df.explain("formatted")
        operator_pattern = r"^\(\d+\) (Scan|Exchange|\w*Python|\w*Join)"
        return re.findall(operator_pattern, capsys.readouterr().out, re.MULTILINE)

    return get_expensive_operators


def test_filtering_result_does_not_duplicate_scan_or_udf(table, costly_steps):
    for result_df in (
        extract_main_text(table("pages")).filter("text != ''"),
        scan_licenses(table("documents")).filter("size(licenses) > 0"),
        find_contamination(table("documents"), table("benchmark")).filter(
            "contaminated"
        ),
    ):
        assert costly_steps(result_df) == ["Scan", "ArrowEvalPython"]


def test_rule_ensemble_scoring_is_a_projection(table, costly_steps):
    model = RuleEnsemble(0.0, {(Condition("n_words", True, 20),): 2.0})
    assert costly_steps(classify_quality(table("documents"), model)) == ["Scan"]


def test_typical_conversations_are_shuffled_once(table, costly_steps):
    operators = costly_steps(format_chat_windows(table("conversations")))
    assert operators.count("Exchange") == 1
