"""Headed CSV import and export of loan tables, predictions and metrics.

The lender exchanges loans as headed, comma-separated text.  Readers take a declared
schema (type inference only when none is given); writers overwrite their target and
keep leading and trailing white space inside values, which carries meaning in the
category columns (`' B'`, `'finance '`).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_KEEP_SPACE = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


# Marker that no field holds: an unquoted empty field then reads as NULL and a quoted
# empty field ("") as the empty string, the two values the writer produces.
_READ_NULL = "\u0000"


def _reader(spark: SparkSession, schema, encoding: str | None):
    r = (spark.read.option("header", "true").option("mode", "FAILFAST").options(**_KEEP_SPACE)
         .option("nullValue", _READ_NULL))
    if encoding:
        r = r.option("encoding", encoding)
    if schema is not None:
        r = r.schema(schema)
    else:
        r = r.option("inferSchema", "true")
    return r


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV file or folder; empty fields are NULL."""
    return _reader(spark, schema, None).csv(path)


def csv_scan_encoded(
    spark: SparkSession, path: str, encoding: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read headed CSV text in a named character set (ISO-8859-1, GBK, cp1252, ...)."""
    return _reader(spark, schema, encoding).csv(path)


def csv_scan_parts(
    spark: SparkSession, paths: Sequence[str], schema: T.StructType | None = None
) -> DataFrame:
    """Read several part files as one table; each part's header says the order of its columns.

    Parts must have the same columns.  With a schema, a header that names others is an error.
    """
    def part(path: str) -> DataFrame:
        if schema is None:
            return csv_scan(spark, path)
        header = spark.read.option("header", "true").options(**_KEEP_SPACE).csv(path).columns
        return _reader(spark, T.StructType([schema[c] for c in header]), None).option("enforceSchema", "false").csv(path)

    table = reduce(DataFrame.unionByName, map(part, paths))
    return table.select(*schema.names) if schema is not None else table


def csv_sink(df: DataFrame, path: str, encoding: str | None = None) -> str:
    """Write ``df`` as headed CSV, replacing whatever the folder held before."""
    w = (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escapeQuotes", "true")
        .options(**_KEEP_SPACE)
    )
    if encoding:
        w = w.option("encoding", encoding)
    w.csv(path)
    return path


def prediction_sink(df: DataFrame, path: str, layout: str = "probability",
                    key: str = "loan_id", score: str = "score") -> str:
    """Write predictions in one of the lender's two layouts.

    * ``probability``: columns ``id, isDefault`` (a probability of default).
    * ``labels``: columns ``user_id, loan_id, is_default_predicted`` (a 0/1 label).
    """
    if layout == "probability":
        out = df.select(F.col(key).cast("long").alias("id"), F.col(score).cast("double").alias("isDefault"))
    elif layout == "labels":
        out = df.select(
            F.col("user_id").cast("long").alias("user_id"),
            F.col(key).cast("long").alias("loan_id"),
            F.col(score).cast("int").alias("is_default_predicted"),
        )
    else:
        raise ValueError(f"unknown prediction layout {layout!r}")
    return csv_sink(out, path)


def metrics_table(spark: SparkSession, metrics: dict[str, float]) -> DataFrame:
    """Named run metrics as a ``(metric, value)`` table."""
    rows = [(str(k), None if v is None else float(v)) for k, v in metrics.items()]
    return spark.createDataFrame(rows, "metric string, value double")


def metrics_sink(df: DataFrame, path: str) -> str:
    """Write a ``(metric, value)`` table; a wide one-row table is unpivoted first."""
    if set(df.columns) != {"metric", "value"}:
        df = df.unpivot([], [F.col(c).cast("double") for c in df.columns], "metric", "value")
    return csv_sink(df.coalesce(1), path)
