"""Where jobs keep checkpoints and the folders they write.

Everything goes under the shared folder the session names in
``spark.checkpoint.dir``, so that a lost executor never takes data with it.
Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder every executor can reach")
        # spark.checkpoint.dir is fixed when the session starts; a local session
        # without it gets a private folder as its checkpoint directory instead.
        root = tempfile.mkdtemp(prefix="salesmart-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint root, one per call."""
    return f"{checkpoint_root(spark)}/salesmart/{purpose}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def write_once(df, root: str, name: str) -> DataFrame:
    """Write ``df`` as the Parquet folder ``<root>/<name>``, which must not exist yet, and read it back.

    Rows go to a hidden staging folder first and are moved when complete, so the
    folder exists whole or not at all.
    """
    spark = df.sparkSession
    fs, target = _fs(spark, f"{root.rstrip('/')}/{name}")
    _, staging = _fs(spark, f"{root.rstrip('/')}/_staging/{name}-{uuid.uuid4().hex}")
    df.write.parquet(staging.toString())
    if not fs.rename(staging, target):
        raise OSError(f"could not move {staging} to {target}")
    return spark.read.parquet(target.toString())


def run_concurrently(tasks: dict, workers: int = 4) -> dict:
    """Run independent Spark jobs from a few driver threads; ``{name: callable}`` to results.

    Each callable submits its own jobs. Spark schedules jobs of several threads
    side by side, so small jobs fill the executors instead of queuing behind
    one another. Any failure is raised after all tasks finish.
    """
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
