"""Rows are spread over more tasks before they grow wide."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from loanrisk.sources.workspace import cut_lineage, spread


def test_spread_bounds_the_rows_of_a_partition(spark):
    narrow = spark.range(1000).coalesce(1)
    assert max(len(p) for p in spread(narrow, 100).rdd.glom().collect()) <= 110
    assert spread(narrow).rdd.getNumPartitions() == 1


def largest_part(rows) -> int:
    return max(len(p) for p in rows.select("label").rdd.glom().collect())


class Reached(Exception):
    """Ends a job once the rows in question are seen."""


def rows_given_to(monkeypatch, step: str, job, *inputs):
    """The rows that ``job`` passes to ``step``, with tasks of few loans."""
    def kept(rows, *args, **settings):
        raise Reached(rows)

    monkeypatch.setattr("loanrisk.sources.workspace.FIT_ROWS", 20)
    monkeypatch.setattr(step, kept)
    with pytest.raises(Reached) as found:
        job(*inputs)
    return found.value.args[0]


def test_checkpoints_carry_no_inferred_constraints(spark):
    rows = spark.range(5).select("id", *[(F.col("id") + i).alias(f"c{i}") for i in range(3)]).where("c1 > 1")
    with ThreadPoolExecutor(3) as pool:
        kept = list(pool.map(cut_lineage, [rows.select("*") for _ in range(3)]))
    assert [k.count() for k in kept] == [4] * 3
    assert all(k._jdf.queryExecution().analyzed().constraints().isEmpty() for k in kept)
    assert spark.conf.get("spark.sql.constraintPropagation.enabled") == "true"
