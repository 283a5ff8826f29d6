"""From raw documents to sharded training text: rules, near duplicates, leaks, mix, shards.

Each stage works on all that the one before it kept, written as Parquet and read again, so a
lost executor never costs more than the stage at hand.  All stages but the last return the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanrisk.llm.decontamination import drop_leaks
from loanrisk.llm.mixing import repeat_by_mix
from loanrisk.llm.neardup import keep_one_of_each_group
from loanrisk.llm.quality import keep_good_documents
from loanrisk.llm.scratch import Scratch
from loanrisk.llm.sharding import shard_documents


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that are long enough and don't repeat themselves."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Every document once, and those of heavier sources a second time, up to 1.5 times all words."""
    return repeat_by_mix(docs, total_share=1.5, least=1.0)


def sharding(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents with the shard of nearly equal bytes, and the slot in it, that each belongs to."""
    return shard_documents(docs, shards=24)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mix", source_mix),
    ("sharding", sharding),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    with Scratch(spark, "corpus") as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.save(stage(spark, docs, tables))
        return scratch.save(STAGES[-1][1](spark, docs, tables), keep=True)
