"""Models of past years on the year that follows."""

from __future__ import annotations

import numpy as np
import pytest

from tarmac import config
from tarmac.plans import experiment
from tarmac.session import run_folder
from tarmac.sources.tables import read_table


def test_fit_summary_names_each_model(spark, small):
    rows, catalog = read_table(spark, small, "ontime_rows"), read_table(spark, small, "model_catalog")
    for tuned in (True, False):
        request = spark.createDataFrame([(1, "1987-2008", "lr", "nbc", 10, tuned)], (
            "request_id bigint, years_arg string, regressions_arg string, classifications_arg string, "
            "class_interval int, cross_validation boolean"))
        got = experiment.model_fit_summary(rows, request, catalog, 1, run_folder(spark, "summary-test")).collect()
        assert [r["model_key"] for r in got] == ["lr", "nbc"]
        assert all(r["fit_seconds"] > 0 and r["training_rows"] == got[0]["training_rows"] > 0 for r in got)
        assert all((r["point"] is not None) == (r["params"] is not None) == (r["mean_metric"] is not None) == tuned for r in got)
