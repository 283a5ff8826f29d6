"""Shards of nearly equal bytes by histogram sort, with one exchange of the rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.llm.histogram import KEY_END, WITHIN, find_splitters
from loanrisk.llm.scratch import Scratch, free_name

#: Bytes that each row takes besides its text.
ROW_BYTES = 8


def text_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text, null counting as none, plus the row's own bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def _key(columns: list[str]) -> Column:
    """Equal texts share the group part of the key; the other columns place a row within it."""
    group = F.xxhash64("text").bitwiseAND(KEY_END - WITHIN)
    return group.bitwiseOR(F.xxhash64(*columns).bitwiseAND(WITHIN - 1))


def shard_documents(
    docs: DataFrame, shards: int, part_bytes: int = 512 << 20, tolerance: float = 0.005
) -> DataFrame:
    """All columns of docs, plus ``shard`` (from 0) and ``slot`` (gapless from 0 in its shard).

    Shards hold nearly equal bytes, within ``tolerance`` of a shard's share or the size of a
    row.  Rows with equal texts stand together, and a group of them is cut only where it
    would unbalance the shards.  Large shards are ordered in parts of about ``part_bytes``,
    so no task handles a whole shard.  Null and empty texts weigh ``ROW_BYTES``.  Rows equal
    in every column stay together.  Columns named shard or slot are replaced.  An empty table
    gives an empty result.  docs is read twice, so it should come from stored files.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    key, place = free_name(docs, "key"), free_name(docs, "place")
    keyed = docs.withColumn(key, _key(sorted(docs.columns)))
    with Scratch(spark, "sharding") as scratch:
        keys = scratch.save(keyed.select(F.col(key).alias("key"), text_size().alias("weight")))
        total = keys.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
        parts = max(1, -(-total // (shards * part_bytes)))
        steps = np.arange(1, shards * parts)
        slack = np.where(steps % parts == 0, tolerance, 0.1 / parts) * total / shards
        found = find_splitters(keys, (total * steps.astype(float) / (shards * parts)).astype(np.int64), slack)
    first_row = np.concatenate([[0], found.rows])
    first_slot = first_row - np.repeat(first_row[::parts], parts)

    @F.pandas_udf("part int, first long")
    def locate(keys: pd.Series) -> pd.DataFrame:
        part = np.searchsorted(found.key, keys.to_numpy(), side="right")
        return pd.DataFrame({"part": part.astype(np.int32), "first": first_slot[part]})

    located = docs.withColumn(key, _key(sorted(docs.columns))).withColumn(place, locate(key))
    order = Window.partitionBy(f"{place}.part").orderBy(key, *[c for c in docs.columns if c == "doc_id"])
    return (
        located.repartitionById(shards * parts, F.col(f"{place}.part"))
        .withColumn("slot", F.col(f"{place}.first") + F.row_number().over(order) - 1)
        .withColumn("shard", F.floor(F.col(f"{place}.part") / parts).cast("int"))
        .select(*docs.columns, "shard", "slot")
    )


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which of 24 equal-sized shards, and which place in it, does each document get?

    One row per document: its size, the CRC-32 of its text, the law that holds (``bytes``:
    shard sizes are nearly equal), its shard and slot.  ``grown_shard`` is null, since adding
    a shard moves the bounds of all.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return shard_documents(docs, shards=24).select(
        "doc_id",
        text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
