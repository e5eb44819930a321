"""Where jobs write, and how reruns replace earlier outputs without deleting.

Jobs never delete or overwrite a folder they were given.  Each run writes
into its own ``run=<run id>`` subfolder of every output table and, after all of
them, a marker.  Run ids sort by start time; readers take the newest run with a
marker, so a run that was stopped part-way is never picked up, and a restarted
run supersedes the earlier one for all tables at once.  Old runs stay until an
operator's retention policy removes them.

Scratch and output folders default to a subfolder of the session's
``spark.checkpoint.dir``, which on a cluster must name shared storage.  Only
a local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_COLUMN = "run"
# Folder that holds one marker for each complete run.
COMPLETED = "completed"


def new_run_id() -> str:
    """A run id that sorts by start time and is unique across drivers."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{stamp}{time.time_ns() % 1_000_000_000:09d}-{uuid.uuid4().hex[:8]}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder this session checkpoints and stages into.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local-mode session without the setting gets a fresh temporary folder,
    which is then set as its checkpoint folder; on a cluster the setting is
    required, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    folder = tempfile.mkdtemp(prefix="ballotlens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/ballotlens/{purpose}/{new_run_id()}"


def run_path(table_dir: str, run_id: str) -> str:
    """Folder of one run's version of a table."""
    return f"{table_dir.rstrip('/')}/{RUN_COLUMN}={run_id}"


def write_parquet_version(df: DataFrame, table_dir: str, run_id: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as this run's version of a Parquet table; returns its path."""
    path = run_path(table_dir, run_id)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def complete_run(spark: SparkSession, out_dir: str, run_id: str) -> None:
    """Mark a run as complete; call it after all of the run's outputs have been written."""
    spark.range(1).select(F.lit(run_id).alias("value")).write.text(run_path(f"{out_dir.rstrip('/')}/{COMPLETED}", run_id))


def newest_complete(spark: SparkSession, folder: str, before: str | None = None) -> str | None:
    """Name of the last subfolder by name, below ``before`` if given, that a write job has completed.

    Spark puts its ``_SUCCESS`` file into a folder after all data files.  Only names are
    listed, and subfolders are looked into from the last one on.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted((s.getPath().getName() for s in files.listStatus(path)), reverse=True) if files.exists(path) else []
    for name in names:
        if (before is None or name < before) and files.exists(path.suffix(f"/{name}/_SUCCESS")):
            return name
    return None


def latest_run_path(spark: SparkSession, out_dir: str, table: str) -> str:
    """Path of a table's version in the newest complete run under ``out_dir``.

    All tables come from the same run, so readers never see outputs of two runs together.
    """
    run = newest_complete(spark, f"{out_dir.rstrip('/')}/{COMPLETED}")
    if run is None:
        raise FileNotFoundError(f"no complete run under {out_dir}")
    return f"{out_dir.rstrip('/')}/{table}/{run}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for Python-side file access in local tests."""
    return path[len("file:") :] if path.startswith("file:") else path

