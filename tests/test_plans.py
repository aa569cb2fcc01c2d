"""Physical plans: filters reach the Parquet scan, no Python runs per row, bounded shuffles."""

from __future__ import annotations

from tarmac.operators import cleaning, metrics
from tarmac.plans import preparation
from tarmac.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_typing_stays_in_the_jvm_and_pushes_the_cancel_filter(spark, small):
    plan = _plan(cleaning.type_flight_columns(read_table(spark, small, "ontime_rows")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "EqualTo(Cancelled,0)" in plan
    assert "Exchange" not in plan


def test_typing_converts_each_field_once(spark, small):
    plan = cleaning.type_flight_columns(read_table(spark, small, "ontime_rows"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 12


def test_projections_do_not_shuffle(spark, small):
    assert "Exchange" not in _plan(cleaning.drop_leakage_columns(read_table(spark, small, "ontime_rows")))


def test_year_selection_is_pushed_to_the_scan(spark, small):
    rows = preparation.flights_for_years(read_table(spark, small, "ontime_rows"), [1999, 2000])
    plan = _plan(cleaning.type_flight_columns(rows))
    assert "In(Year, [1999,2000])" in plan


def test_projection_is_pruned_at_the_scan(spark, small):
    plan = _plan(cleaning.clock_to_minutes(read_table(spark, small, "ontime_rows")))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert ",ArrTime:" not in schema and "<ArrTime:" not in schema and "CRSArrTime" in schema
    assert "TaxiIn" not in schema


def test_preview_limits_each_group_before_the_shuffle(spark, small):
    plan = _plan(metrics.preview_predictions(read_table(spark, small, "delay_predictions")))
    assert "WindowGroupLimit" in plan


def test_metrics_aggregate_partially_before_shuffling(spark, small):
    df = metrics.evaluate_models(read_table(spark, small, "delay_predictions"),
                                 read_table(spark, small, "model_catalog"))
    plan = _plan(df)
    assert "partial_" in plan and "BatchEvalPython" not in plan
