"""Tables that a job writes on its way, in the folder that the whole cluster shares.

A saved table cuts the lineage, survives lost executors, and gives the planner its true
size, so that Spark broadcasts it only while it is small.
"""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from loanrisk.sources.workspace import checkpoint_dir


def _delete(spark: SparkSession, path: str) -> None:
    sc = spark.sparkContext
    if sc._jsc is None:  # the session has ended
        return
    target = sc._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(sc._jsc.hadoopConfiguration()).delete(target, True)


class Scratch:
    """A fresh folder of one run; leaving the ``with`` block deletes all but the kept tables.

    Kept tables back the DataFrame that the job returns.  They go when Python exits.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.root = f"{checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex}"
        self.passing: list[str] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error: object) -> None:
        while self.passing:
            _delete(self.spark, self.passing.pop())

    def path(self, keep: bool = False) -> str:
        path = f"{self.root}/{uuid.uuid4().hex[:8]}"
        if keep:
            atexit.register(_delete, self.spark, path)
        else:
            self.passing.append(path)
        return path

    def save(self, df: DataFrame, keep: bool = False) -> DataFrame:
        """Write the rows once and go on from the written table."""
        path = self.path(keep)
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, df: DataFrame) -> None:
        """Delete a saved table as soon as nothing reads it any more."""
        for path in {f.rsplit("/", 1)[0] for f in df.inputFiles()}:
            for saved in [x for x in self.passing if path.endswith(x.split("://")[-1].lstrip("/"))]:
                self.passing.remove(saved)
                _delete(self.spark, saved)


def free_name(df: DataFrame, wish: str) -> str:
    """A column name that no column of the table has, whatever its case."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish
