"""Table profiles and summary statistics of loan columns.

Everything here is one or two aggregation passes whose output is bounded by the number
of columns (or bins, or grid points), never by the number of loans.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.operators.ordering import running_totals


def class_balance(df: DataFrame, label: str, table_name: str) -> DataFrame:
    """Rows and share per non-NULL label value of one table."""
    counts = df.where(F.col(label).isNotNull()).groupBy(F.col(label).cast("long").alias("label")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    total = F.sum("rows").over(_whole())
    return counts.select(
        F.lit(table_name).alias("table_name"), "label", "rows",
        (F.col("rows") / total).alias("share"),
    )


def _whole():
    from pyspark.sql import Window
    return Window.partitionBy()


def long_values(df: DataFrame, cols: Sequence[str], name: str = "column_name",
                value: str = "value") -> DataFrame:
    """Unpivot numeric columns into ``(column_name, value)`` rows, NULL values dropped."""
    return df.unpivot(
        [], [F.col(c).cast("double").alias(c) for c in cols], name, value
    ).where(F.col(value).isNotNull())


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max per column.

    Quartile at fraction f is the value at 0-based position ``f * (count - 1)`` of the
    sorted values, interpolated between neighbours.  Values are counted per distinct
    value and given running positions by the distributed running total, so no column's
    values are gathered in one place.
    """
    cols = list(cols)
    long = long_values(df, cols)
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
    placed = running_totals(per_value, ["value"], ["_c"], ["column_name"])
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    fracs = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    pos = {q: (F.col("count") - 1) * F.lit(f) for q, f in fracs.items()}
    with_pos = placed.join(stats.select("column_name", "count"), "column_name")
    end = F.col("_c_before") + F.col("_c")  # one past the last position of this value
    picks = []
    for q in fracs:
        lo, hi = F.floor(pos[q]), F.ceil(pos[q])
        picks.append(F.min(F.when(end > lo, F.col("value"))).alias(f"_{q}_lo"))
        picks.append(F.min(F.when(end > hi, F.col("value"))).alias(f"_{q}_hi"))
    quart = with_pos.groupBy("column_name").agg(*picks)
    out = stats.join(quart, "column_name", "left")
    exprs = []
    for q in fracs:
        frac = pos[q] - F.floor(pos[q])
        exprs.append(
            (F.col(f"_{q}_lo") + (F.col(f"_{q}_hi") - F.col(f"_{q}_lo")) * frac).alias(q)
        )
    names = F.array(*[F.lit(c) for c in cols])
    # every requested column appears, an all-NULL one with count 0
    every = df.sparkSession.range(1).select(F.explode(names).alias("column_name"))
    full = every.join(out.select("column_name", "count", "mean", "std", "min", *exprs, "max"),
                      "column_name", "left")
    return full.select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean", "std", "min", "q25", "q50", "q75", "max",
    )


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per column in one pass (rank error at most ``n / accuracy``)."""
    cols = list(cols)
    row = df.agg(*[
        F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(c) for c in cols
    ])
    stacked = row.unpivot([], cols, "column_name", "values")
    return stacked.select(
        "column_name",
        F.posexplode("values").alias("_i", "value"),
    ).select("column_name", (F.col("_i") + 1).cast("int").alias("rank"), "value")


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Row count, and Spark type and non-NULL count per column, in one pass."""
    fields = df.schema.fields
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_nn_{i}") for i, f in enumerate(fields)],
    )
    meta = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_nn_{i}").alias("non_null"))
        for i, f in enumerate(fields)
    ])
    return row.select(F.col("_rows").alias("rows"), F.explode(meta).alias("m")).select(
        F.lit(table_name).alias("table_name"), F.col("m.column_name"),
        F.col("m.position").cast("int").alias("position"), F.col("m.data_type"),
        F.col("rows").cast("long"), F.col("m.non_null").cast("long").alias("non_null"),
    )


#: What rows of one pair of columns add up to: count, means, squared deviations, products, extremes.
MOMENTS = ["n", "mean_a", "mean_b", "aa", "bb", "ab", "low_a", "high_a", "low_b", "high_b"]


def _pair_moments(values: np.ndarray) -> np.ndarray:
    """``MOMENTS`` of every pair of columns over the rows where both are present: moment x column x column."""
    known = ~np.isnan(values)
    present = known.astype(float)
    centre = np.where(known.any(0), np.nan_to_num(values).sum(0) / np.maximum(known.sum(0), 1), 0.0)
    x = np.where(known, values - centre, 0.0)
    n = present.T @ present
    sums, squares = x.T @ present, (x * x).T @ present
    mean = sums / np.maximum(n, 1)
    deviation = np.maximum(squares - mean * sums, 0.0)
    products = x.T @ x - mean * sums.T
    low = np.stack([np.where(k[:, None] & known, values, np.inf).min(0) for k in known.T], 1)
    high = np.stack([np.where(k[:, None] & known, values, -np.inf).max(0) for k in known.T], 1)
    mean = mean + centre[:, None]
    return np.stack([n, mean, mean.T, deviation, deviation.T, products, low, high, low.T, high.T])


def _merged_moments(parts: np.ndarray) -> np.ndarray:
    """Moments of all rows from those of disjoint parts of them, along the first axis."""
    n, mean_a, mean_b, aa, bb, ab, low_a, high_a, low_b, high_b = np.moveaxis(parts, 1, 0)
    total = n.sum(0)
    a, b = ((n * m).sum(0) / np.maximum(total, 1) for m in (mean_a, mean_b))
    da, db = mean_a - a, mean_b - b
    return np.stack([total, a, b, (aa + n * da * da).sum(0), (bb + n * db * db).sum(0), (ab + n * da * db).sum(0),
                     low_a.min(0), high_a.max(0), low_b.min(0), high_b.max(0)])


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are non-NULL.

    Each partition adds up the moments of all pairs batch by batch, and the partitions' moments
    are merged pair by pair.  A pair with fewer than two rows or a constant side gives NULL.
    """
    cols = list(cols)
    first, second = np.triu_indices(len(cols))

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                values = np.stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns], 1)
                found = _pair_moments(values)
                total = found if total is None else _merged_moments(np.stack([total, found]))
        if total is not None:
            arrays = [pa.array(first, pa.int32()), pa.array(second, pa.int32()), *(pa.array(m[first, second]) for m in total)]
            yield pa.RecordBatch.from_arrays(arrays, ["a", "b", *MOMENTS])

    def merged(parts: pa.Table) -> pa.Table:
        n, _, _, aa, bb, ab, low_a, high_a, low_b, high_b = _merged_moments(
            np.stack([parts[m].to_numpy() for m in MOMENTS], 1))
        a, b = parts["a"][0].as_py(), parts["b"][0].as_py()
        defined = n > 1 and low_a < high_a and low_b < high_b and aa * bb > 0
        corr = None if not defined else 1.0 if a == b else float(np.clip(ab / np.sqrt(aa * bb), -1.0, 1.0))
        both = [(a, b), (b, a)][: 1 + (a != b)]
        return pa.table({"col_a": [cols[i] for i, _ in both], "col_b": [cols[j] for _, j in both],
                         "corr": pa.array([corr] * len(both), pa.float64())})

    values = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    parts = values.mapInArrow(moments, "a int, b int, " + ", ".join(f"{m} double" for m in MOMENTS))
    nothing = df.sparkSession.createDataFrame(
        [(int(i), int(j), *([0.0] * 6), float("inf"), float("-inf"), float("inf"), float("-inf"))
         for i, j in zip(first, second)], parts.schema)
    return parts.union(nothing).groupBy("a", "b").applyInArrow(merged, "col_a string, col_b string, corr double")


def correlation_with(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Correlation of each column with one target column, pairwise-complete."""
    cols = list(cols)
    t = F.col(target).cast("double")
    row = df.agg(*[
        F.try_divide(F.regr_sxy(t, F.col(c).cast("double")),
                     F.sqrt(F.regr_sxx(t, F.col(c).cast("double")) * F.regr_syy(t, F.col(c).cast("double"))))
        .alias(f"_r{i}")
        for i, c in enumerate(cols)
    ])
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.when(F.col(f"_r{i}").isNotNull(),
                        F.least(F.greatest(F.col(f"_r{i}"), F.lit(-1.0)), F.lit(1.0))).alias("corr"))
        for i, c in enumerate(cols)
    ])
    return row.select(F.explode(cells).alias("c")).select("c.column_name", "c.corr")


def _attach(rows: DataFrame, stats: DataFrame, by: list[str]) -> DataFrame:
    """Join per-group statistics (one row per group: small and bounded) onto rows."""
    if by:
        return rows.join(stats, by)
    return rows.withColumn("_all", F.lit(0)).join(
        stats.withColumn("_all", F.lit(0)), "_all").drop("_all")


def score_histogram(df: DataFrame, score: str, by: Sequence[str] = (), bins: int = 120) -> DataFrame:
    """Equal-width histogram per group with every bin present, counts and densities.

    Bin b covers ``[lo + (b-1) w, lo + b w)``; the maximum lands in the last bin.  With a
    constant score, all values are in bin 1 and width and density are NULL.
    """
    by = list(by)
    vals = df.where(F.col(score).isNotNull())
    stats = vals.groupBy(*by).agg(
        F.min(score).alias("_lo"), F.max(score).alias("_hi"), F.count(F.lit(1)).alias("_n")
    ).withColumn("_w", F.when(F.col("_hi") > F.col("_lo"), (F.col("_hi") - F.col("_lo")) / F.lit(bins)))
    # stats has one row per group: a small, bounded side for both joins below
    placed = _attach(vals, stats, by)
    b = F.when(F.col("_w").isNull(), F.lit(1)).otherwise(
        F.least(F.floor((F.col(score) - F.col("_lo")) / F.col("_w")) + 1, F.lit(bins))
    ).cast("int")
    counts = placed.groupBy(*by, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(*by, "_lo", "_w", "_n", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    full = grid.join(counts, by + ["bin"], "left")
    return full.select(
        *by, "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        (F.coalesce(F.col("count"), F.lit(0)) / (F.col("_n") * F.col("_w"))).alias("density"),
    )


def score_density(df: DataFrame, score: str, by: Sequence[str] = (), points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on an even grid from min to max.

    Bandwidth ``h = sd * n^(-1/5)`` (sample deviation).  Each score adds its kernel to
    all grid points of its group; map-side partial aggregation keeps the shuffle to one
    row per grid point and partition.
    """
    by = list(by)
    vals = df.where(F.col(score).isNotNull())
    stats = vals.groupBy(*by).agg(
        F.min(score).alias("_lo"), F.max(score).alias("_hi"), F.count(F.lit(1)).alias("_n"),
        F.stddev_samp(score).alias("_sd"),
    ).withColumn("_h", F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    placed = _attach(vals, stats, by)
    k = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    expanded = placed.select(*by, score, "_lo", "_hi", "_h", k)
    x = F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo")) / F.lit(points - 1)
    u = (x - F.col(score)) / F.col("_h")
    phi = F.exp(-u * u / 2) / F.lit((2 * 3.141592653589793) ** 0.5)
    sums = expanded.groupBy(*by, "point").agg(
        F.sum(F.when(F.col("_h") > 0, phi)).alias("_s")
    )
    out = _attach(sums, stats, by)
    x2 = F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo")) / F.lit(points - 1)
    return out.select(
        *by, F.col("point").cast("int"), x2.alias("x"),
        F.when(F.col("_h") > 0, F.col("_s") / (F.col("_n") * F.col("_h"))).alias("density"),
    )


def distribution_shift(base: DataFrame, others: dict[str, DataFrame], numeric: Sequence[str],
                       categorical: Sequence[str]) -> DataFrame:
    """How far each column of other tables lies from ``base``: one row per table and column that it has.

    ``distance`` is, for numbers, the largest gap between the two shares of values up to any
    value, and for categories half the sum of the gaps between their shares.  NULLs count only in
    the missing shares; without any value on one side the distance is NULL.  Values are counted
    before they are sorted, and the running totals need no single-task window.
    """
    tables = {"base": base, **{f"other_{i}": t for i, t in enumerate(others.values())}}

    def counts(columns: Sequence[str], kind: str) -> DataFrame:
        parts = []
        for name, table in tables.items():
            own = [c for c in columns if c in table.columns]
            long = table.select(*[F.col(c).cast(kind).alias(c) for c in own]).unpivot([], own, "column_name", "value")
            parts.append(long.select("column_name", "value", *[F.lit(int(n == name)).alias(n) for n in tables]))
        return reduce(DataFrame.unionByName, parts).groupBy("column_name", "value").agg(*[F.sum(n).alias(n) for n in tables])

    def totals(counted: DataFrame) -> DataFrame:
        missing = [F.sum(F.when(F.col("value").isNull(), F.col(n)).otherwise(0)).alias(f"{n}_missing") for n in tables]
        return counted.groupBy("column_name").agg(*[F.sum(n).alias(f"{n}_rows") for n in tables], *missing)

    def gap(name: str):
        share = [F.try_divide(F.col(n), F.col(f"{n}_rows") - F.col(f"{n}_missing")) for n in ("base", name)]
        return F.abs(share[0] - share[1])

    numbers, words = counts(numeric, "double"), counts(categorical, "string")
    ranked = running_totals(numbers.where(F.col("value").isNotNull()), "value", list(tables), "column_name")
    upto = ranked.select("column_name", *[(F.col(n) + F.col(f"{n}_before")).alias(n) for n in tables])
    results = []
    for counted, shares, total in ((numbers, upto, F.max), (words, words.where(F.col("value").isNotNull()), lambda g: F.sum(g) / 2)):
        sizes = totals(counted)
        distances = shares.join(sizes, "column_name").groupBy("column_name").agg(
            *[total(gap(n)).alias(f"{n}_distance") for n in list(tables)[1:]])
        results.append(sizes.join(distances, "column_name", "left"))
    both = results[0].unionByName(results[1])
    missing = lambda n: F.try_divide(F.col(f"{n}_missing"), F.col(f"{n}_rows"))
    return reduce(DataFrame.unionByName, [
        both.where(F.col("column_name").isin([c for c in (*numeric, *categorical) if c in table.columns])).select(
            F.lit(population).alias("population"), "column_name", missing(f"other_{i}").alias("missing_share"),
            missing("base").alias("train_missing_share"), F.col(f"other_{i}_distance").alias("distance"))
        for i, (population, table) in enumerate(others.items())])
