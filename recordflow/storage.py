"""Where jobs keep what they write: tables, quarantines, stream checkpoints.

Jobs never use a machine-local temporary folder on a cluster. Every location is derived from the
shared folder that the cluster names in ``spark.checkpoint.dir``; a local session without that
setting gets a fresh folder of its own, so tests and notebooks still run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


_LOCAL_SHARED: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder, making a local one only where none is configured.

    The folder is ``spark.checkpoint.dir`` when set, else the SparkContext's checkpoint folder. A
    local session with neither gets a fresh folder of its own, registered as its checkpoint
    folder; a cluster session with neither is an error, since a machine-local folder would not be
    shared by the executors.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    if sc.applicationId in _LOCAL_SHARED:
        return _LOCAL_SHARED[sc.applicationId]
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; jobs on a cluster need a shared folder for their output"
        )
    app = sc.applicationId
    if app not in _LOCAL_SHARED:
        local = tempfile.mkdtemp(prefix="recordflow-")
        sc.setCheckpointDir(local)
        _LOCAL_SHARED[app] = local
    return _LOCAL_SHARED[app]


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of a job under the shared folder; a fresh run id unless one is given."""
    return f"{shared_dir(spark)}/recordflow/{job}/{run_id or uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a DataFrame to a fresh job folder and read it back.

    Later steps then neither compute it again nor depend on the executors that did, and Spark knows
    the table's size when it plans them. The folder stays until the shared folder is cleaned.
    """
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/recordflow/_rdd_checkpoints")


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist), without a Spark job."""
    fs, p = _filesystem(spark, folder)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def finished_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders under ``folder`` that Spark has written to the end."""
    fs, found = _filesystem(spark, f"{folder}/*/_SUCCESS")
    return [status.getPath().getParent().getName() for status in fs.globStatus(found) or []]
