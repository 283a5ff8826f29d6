"""Ordinals, running totals, ranks and top-k without a single-task window.

A window over a whole table (or over one label) puts every row in one task.  Here
the rows are range-partitioned on the ordering keys instead; each partition is
totalled, the small table of partition totals is turned into offsets, and a window
*inside each partition* finishes the job.  Work per task stays bounded by the
partition size however large the table grows.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.sources.workspace import cut_lineage


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    conds = [left[k].eqNullSafe(right[k]) for k in keys]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_totals(
    df: DataFrame,
    order_by: Sequence[str] | str,
    values: Sequence[str] | str,
    group_by: Sequence[str] | str = (),
    partitions: int | None = None,
    suffix: str = "_before",
) -> DataFrame:
    """For each value column ``v`` add ``v_before``: the sum of ``v`` over earlier rows.

    "Earlier" means smaller in ``order_by`` within the same ``group_by`` values; the
    ordering must be total (add a unique tie-breaker column).  NULL group values are a
    group of their own.  Pass only the columns needed (keys and values): the input is
    written once to the checkpoint folder.
    """
    order_by, values, group_by = _names(order_by), _names(values), _names(group_by)
    n = _partitions(df, partitions)
    # Range bounds come from sampling, so two evaluations of the same plan may cut the
    # rows differently.  The tagged rows are written once (a reliable checkpoint) and
    # both the partition totals and the local windows read that one copy.
    tagged = cut_lineage(
        df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in group_by + order_by])
        .withColumn("_pid", F.spark_partition_id())
    )
    part = tagged.groupBy(*group_by, "_pid").agg(
        *[F.sum(v).alias(f"_tot_{v}") for v in values]
    )
    ow = Window.partitionBy(*group_by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part.select(
        *[F.col(g).alias(f"_g_{g}") for g in group_by],
        F.col("_pid").alias("_opid"),
        *[F.coalesce(F.sum(f"_tot_{v}").over(ow), F.lit(0)).alias(f"_off_{v}") for v in values],
    )
    lw = (
        Window.partitionBy("_pid", *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = tagged.select(
        "*", *[F.coalesce(F.sum(v).over(lw), F.lit(0)).alias(f"_loc_{v}") for v in values]
    )
    cond = reduce(
        lambda a, b: a & b,
        [local[g].eqNullSafe(offsets[f"_g_{g}"]) for g in group_by],
        local["_pid"] == offsets["_opid"],
    )
    # offsets holds one row per (group, partition); the planner broadcasts it when small.
    joined = local.join(offsets, cond, "inner")
    return joined.select(
        *[local[c] for c in df.columns],
        *[(F.col(f"_off_{v}") + F.col(f"_loc_{v}")).alias(f"{v}{suffix}") for v in values],
    )


def with_ordinal(
    df: DataFrame,
    order_by: Sequence[str] | str,
    group_by: Sequence[str] | str = (),
    name: str = "ordinal",
    partitions: int | None = None,
) -> DataFrame:
    """0-based position of each row in ``order_by`` order, within ``group_by``.

    Equivalent to ``row_number() - 1`` over a window partitioned by ``group_by``, but
    never routes a whole group through one task.
    """
    one = df.withColumn("_one", F.lit(1).cast("long"))
    out = running_totals(one, order_by, ["_one"], group_by, partitions)
    return out.withColumnRenamed("_one_before", name).drop("_one")


def with_ordinal_by_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str] | str,
    group_by: Sequence[str] | str = (),
    name: str = "ordinal",
) -> DataFrame:
    """``with_ordinal`` computed on the narrow (key, order, group) columns and joined back.

    ``key`` must be unique in ``df``; only the narrow columns go through the checkpoint.
    """
    order_by, group_by = _names(order_by), _names(group_by)
    cols = list(dict.fromkeys([key, *group_by, *[c for c in order_by if c in df.columns]]))
    narrow = df.select(*cols)
    extra = [c for c in order_by if c not in df.columns]
    if extra:
        raise ValueError(f"order columns {extra} are not in the table")
    ranked = with_ordinal(narrow, order_by, group_by, name).select(key, name)
    return df.join(ranked, key, "inner")


def hash_order_key(key: str = "loan_id", seed: int | str = 0) -> Column:
    """Seeded shuffle key: lower-case hex MD5 of ``'<key>:<seed>'``.

    Sorting by it (ties by the key) gives a reproducible shuffled order that does not
    depend on partitioning.
    """
    return F.md5(F.concat(F.col(key).cast("string"), F.lit(f":{seed}")))


def rescale_by_rank(
    df: DataFrame, score: str = "p", key: str = "id",
    cuts: tuple[float, float, float] = (0.6, 0.8, 0.85),
    factors: tuple[float, float] = (0.2, 2.0),
) -> DataFrame:
    """Rescale scores by 0-based ascending rank ``i`` (ties by key) among ``n`` rows.

    ``i < floor(c0 n)`` gives 0, ``i < floor(c1 n)`` gives ``f0 * p``,
    ``i < floor(c2 n)`` gives ``f1 * p`` (not clipped), the rest 1.
    """
    scored = df.where(F.col(score).isNotNull())
    n = scored.count()
    ranked = with_ordinal(scored, [score, key], name="_rank")
    b0, b1, b2 = (int(Fraction(str(c)) * n) for c in cuts)
    i, p = F.col("_rank"), F.col(score)
    return ranked.select(
        F.col(key),
        F.when(i < b0, F.lit(0.0))
        .when(i < b1, p * F.lit(factors[0]))
        .when(i < b2, p * F.lit(factors[1]))
        .otherwise(F.lit(1.0))
        .alias(score),
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a bounded top-k, not a full sort)."""
    return df.orderBy(*order).limit(k)


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based rank of each row of a small result table (one row per feature/column)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def best_candidate(results: DataFrame, metric: str, tie_break: Sequence[Column]) -> DataFrame:
    """The single highest-scoring row of a candidate table."""
    return results.orderBy(F.col(metric).desc_nulls_last(), *tie_break).limit(1)
