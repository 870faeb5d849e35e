"""Shared working folders and small session helpers.

Jobs that write intermediate or serving data need a folder every executor can reach. The cluster
names one in ``spark.checkpoint.dir``; every folder this package creates lives below it, under a
fresh, uniquely named subfolder per run, so concurrent or repeated runs never collide and nothing
outside that subfolder is touched.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide checkpoint folder, setting one only for local sessions.

    On a cluster the folder must be configured (``spark.checkpoint.dir``); a machine-local
    temporary folder would not be visible to other executors, so none is invented there.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CONF_KEY} is not set; configure a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="series-lens-")
    spark.conf.set(_CONF_KEY, local)
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one run of one job; its first writer creates it."""
    base = shared_dir(spark)
    return f"{base}/series-lens/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder and return it.

    Used where a result is both written and returned, or read and then overwritten, so the data
    is computed once and survives the loss of an executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back.

    Readers start from the files, so both sides of a join with it are shuffled and adaptive execution
    can split keys that hold many rows.
    """
    path = f"{new_run_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))
