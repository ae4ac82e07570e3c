"""Tests that sub-forests can start on any executor and then stay local to their cached data."""

from dataclasses import replace

from pyspark.ml.classification import RandomForestClassifier

from wireloom.models import presets
from wireloom.runtime import beside_cached_rows

LOCALITY_WAIT_KEY = "spark.locality.wait.process"


def get_locality_wait(spark):
    return spark.sparkContext.getConf().get(LOCALITY_WAIT_KEY)


def test_subforests_fit_on_uncached_input_with_locality_wait(spark, monkeypatch):
    fit_calls = []
    original_fit = RandomForestClassifier.fit

    def spy_fit(estimator, df):
        fit_calls.append((df.is_cached, get_locality_wait(spark)))
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    flows_df = spark.range(100).selectExpr(
        "string(id) AS flow_id", "id % 2 AS x", "string(x) label"
    )
    replace(presets.FOREST, trees=2, trees_per_grove=1, max_depth=1).fit(
        flows_df, ["x"]
    )
    assert fit_calls == [(False, "120s")] * 2 and get_locality_wait(spark) is None


def test_locality_wait_stays_set_until_last_context_exits(spark):
    with beside_cached_rows(spark):
        with beside_cached_rows(spark):
            pass
        assert get_locality_wait(spark) == "120s"
    assert get_locality_wait(spark) is None


def test_user_configured_locality_wait_is_preserved(spark):
    conf = spark._jsc.sc().conf().set(LOCALITY_WAIT_KEY, "1s")
    try:
        with beside_cached_rows(spark):
            assert get_locality_wait(spark) == "1s"
        assert get_locality_wait(spark) == "1s"
    finally:
        conf.remove(LOCALITY_WAIT_KEY)
