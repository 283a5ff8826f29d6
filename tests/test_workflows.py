"""Workflows on the smallest tables: keys, ranges, segments and names of what they return."""

from __future__ import annotations

import os

import pytest
from loanrisk.operators.profile import correlation_matrix, correlation_with


@pytest.fixture(scope="module")
def tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 3.9, 5.0), (3.0, 6.1, 5.0)], "a double, b double, c double")
    corr = {(r.col_a, r.col_b): r["corr"] for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert corr["a", "c"] is None and corr["c", "c"] is None and corr["a", "b"] > 0.99
    assert {r.column_name: r["corr"] for r in correlation_with(df, ["b", "c"], "a").collect()}["c"] is None
