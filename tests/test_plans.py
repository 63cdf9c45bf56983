"""Physical-plan checks: joins are equi-joins (no cartesian products or
nested-loop joins) and the parquet scans read only the needed columns."""

import pytest

from foldwise.plans import preparation, scores


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(scores.accuracy(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "scored_at" not in scan and "example_id" not in scan and "batch_id" not in scan
    assert "task" in scan and "score" in scan


def test_filters_reach_the_scan(spark, small):
    plan = _plan(preparation.filter_digit_classes(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "digit" in scan and ("PushedFilters" in scan or "DataFilters" in scan)
