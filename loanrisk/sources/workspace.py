"""Where jobs put the tables, models and reports they write.

Jobs write into a shared folder that every executor can read: the session setting
``loanrisk.output.dir`` when given, else a ``loanrisk`` folder under the cluster's
``spark.checkpoint.dir``.  On a local master with neither setting a fresh folder under
the system temp directory is created and used as the checkpoint folder too, so that
``DataFrame.checkpoint()`` works in single-machine runs; a cluster run without a shared
folder is refused instead of silently writing to one machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "loanrisk.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"
INFERENCE_CONF = "spark.sql.constraintPropagation.enabled"
#: An iterative learner's task has about this many rows, or more where there are tasks for every core.
FIT_ROWS = 20_000
#: Sessions that write checkpoints now: how many, and the setting of ``INFERENCE_CONF`` to go back to.
_writing: dict[SparkSession, tuple[int, str]] = {}
_guard = Lock()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session, creating one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or _conf(spark, CHECKPOINT_CONF)
    if current is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder before running loanrisk jobs"
            )
        current = tempfile.mkdtemp(prefix="loanrisk-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root of job outputs; stable across sessions that share the same settings.

    Spark checkpoints into a fresh subfolder per session, so outputs hang off the
    configured folder itself, which a later session (resuming a run) sees again.
    """
    explicit = _conf(spark, OUTPUT_CONF)
    if explicit:
        return explicit.rstrip("/")
    configured = _conf(spark, CHECKPOINT_CONF)
    if configured:
        return f"{configured.rstrip('/')}/loanrisk"
    return f"{checkpoint_dir(spark)}/loanrisk"


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job run: ``<root>/<job>/<run_id>``; a new id per call by default."""
    return f"{output_root(spark)}/{job}/{run_id or uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: the plan restarts from files in the shared folder.

    Iterative jobs (boosting rounds, generations of a search) call this so that their
    plans do not grow with every round and a lost executor does not replay the
    whole history.
    """
    checkpoint_dir(df.sparkSession)
    with _no_inference(df.sparkSession):
        return df.checkpoint(eager=True)


@contextmanager
def _no_inference(spark: SparkSession) -> Iterator[None]:
    """Keep Spark from inferring constraints between columns.

    A checkpoint would carry them along, but their number can double with every derived column,
    until they fill the driver's memory.  Several threads may write checkpoints at once.
    """
    with _guard:
        count, before = _writing.get(spark) or (0, spark.conf.get(INFERENCE_CONF))
        _writing[spark] = count + 1, before
        spark.conf.set(INFERENCE_CONF, "false")
    try:
        yield
    finally:
        with _guard:
            count, before = _writing.pop(spark)
            if count > 1:
                _writing[spark] = count - 1, before
            else:
                spark.conf.set(INFERENCE_CONF, before)


def right_size(df: DataFrame, rows: int, rows_per_partition: int = FIT_ROWS) -> DataFrame:
    """Fewer partitions for small inputs to iterative learners.

    Each optimiser step is one Spark job over every partition; a few thousand rows
    spread over hundreds of partitions spend their time in task scheduling.  Large
    inputs keep their partitioning.
    """
    wanted = max(1, -(-rows // rows_per_partition))
    if wanted < df.rdd.getNumPartitions():
        return df.coalesce(wanted)
    return df


def spread(df: DataFrame, rows_per_partition: int = 50_000) -> DataFrame:
    """More partitions where rows are about to grow wide, so that no task holds too many of them.

    A narrow table is read in few partitions, however many rows they hold.  Small inputs keep
    their partitioning.
    """
    wanted = -(-df.count() // rows_per_partition)
    return df.repartition(wanted) if wanted > df.rdd.getNumPartitions() else df


def spread_for_fits(df: DataFrame) -> DataFrame:
    """Evenly filled partitions for a learner that passes over the rows many times.

    A compressed table file may hold all its rows in one or two read tasks, and the other cores
    then wait in every pass.  Every core gets a share, and large inputs more than one.  Inputs of
    up to ``FIT_ROWS`` rows keep their partitioning.
    """
    rows = df.count()
    if rows <= FIT_ROWS:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(min(-(-rows // FIT_ROWS), cores), -(-rows // 50_000)))
