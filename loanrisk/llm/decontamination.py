"""Benchmark items inside documents: MinHash containment search, confirmed on all shingles.

An item's sketch is made of its smallest shingle hashes.  A document that contains most of the
item contains one of these almost surely, however long the document is, so documents need no
sketch of their own.  Items are partitioned by size: each partition has a bound on the hashes in
its sketches (small items need high ones), and a document's shingles above every bound are
passed over.  Built from DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.scratch import Scratch, free_name
from loanrisk.llm.words import WORD

#: Words per shingle, share of an item's shingles that makes a leak, hashes per sketch.
WIDTH, CONTAINED, SKETCH = 5, 0.8, 12


def text_id(text: str = "text") -> Column:
    """A fingerprint of the text: copies of a text are searched once."""
    return F.xxhash64(text)


def _shingles(table: DataFrame, keys: list[str]) -> DataFrame:
    """keys and ``shingle``: the hash of every run of WIDTH words of the text, in lower case."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))
    names = [f"word_{k}" for k in range(WIDTH)]
    listed = table.select(*keys, words.alias("words")).where(F.size("words") >= WIDTH)
    shifted = [F.slice("words", k + 1, F.size("words") - (WIDTH - 1)).alias(n) for k, n in enumerate(names)]
    runs = listed.select(*keys, F.inline(F.arrays_zip(*shifted)).alias(*names))
    return runs.select(*keys, F.xxhash64(*names).alias("shingle"))


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(text_id, item_id, shared, item_size): texts of docs that contain an item of items.

    A text contains an item if it has at least 80% of the item's distinct 5-word shingles.  Texts
    and items that are null or shorter than five words are never found.  Items that share an
    item_id but not a text are told apart in the search and may give several rows.  Text by text
    the answer depends on the text alone, so repeated rows and copies share one row; ``text_id``
    leads back to them.  Other columns play no part.
    """
    with Scratch(docs.sparkSession, "leaks") as scratch:
        keys = ["item_id", "version"]
        full = _shingles(items.select("item_id", "text", F.xxhash64("text").alias("version")), keys).distinct()
        by_size = (
            full.groupBy(*keys)
            .agg(F.count("*").alias("item_size"), F.sort_array(F.collect_set("shingle")).alias("all"))
            .select(*keys, "item_size", F.slice("all", 1, SKETCH).alias("sketch"))
            .withColumn("partition", F.floor(F.log2("item_size")))
        )
        by_size = scratch.save(by_size)
        full = scratch.save(full.join(by_size.select(*keys, "item_size"), keys))
        bounds = by_size.groupBy("partition").agg(F.max(F.element_at("sketch", -1)).alias("bound"))
        highest = bounds.agg(F.max("bound")).first()[0]
        sketches = by_size.select(*keys, F.explode("sketch").alias("shingle"))
        texts = docs.select(text_id().alias("text_id"), "text")
        seen = _shingles(texts, ["text_id"]).where(F.col("shingle") <= F.lit(highest))
        # Several sketched shingles of one item may be found, so a pair can come more than once.
        maybe = scratch.save(seen.join(sketches, "shingle").select("text_id", *keys).distinct())
        once = texts.join(maybe.select("text_id").distinct(), "text_id", "left_semi").dropDuplicates(["text_id"])
        found = (
            _shingles(once, ["text_id"])
            .distinct()
            .join(full, "shingle")
            .groupBy("text_id", *keys)
            .agg(F.count("*").alias("shared"), F.first("item_size").alias("item_size"))
            .join(maybe, ["text_id", *keys], "left_semi")
            .where(F.col("shared") >= F.lit(CONTAINED) * F.col("item_size"))
        )
        return scratch.save(found.select("text_id", "item_id", "shared", "item_size"), keep=True)


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of docs whose text contains no item; see find_leaks."""
    leaks = find_leaks(docs, items).select("text_id").distinct()
    own = free_name(docs, "own_text_id")
    return (
        docs.withColumn(own, text_id())
        .join(leaks.withColumnRenamed("text_id", f"{own}_"), F.col(own) == F.col(f"{own}_"), "left_anti")
        .drop(own)
    )


def leaked_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents contain which benchmark items, and how much of them?"""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    leaks = find_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return (
        docs.select("doc_id", text_id().alias("text_id"))
        .join(leaks, "text_id")
        .select("doc_id", "item_id", "shared", "item_size")
    )
