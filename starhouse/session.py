"""Session-level helpers: where jobs write their working files, and how long plans are cut short.

Jobs that write files (warehouse builds, staging, streaming checkpoints) need a folder that every
executor can reach: the shared folder named by ``spark.checkpoint.dir``. Only a session whose
master is local may leave it unset; a fresh local folder is then used, since driver and executors
are one process. On a cluster the missing setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared working folder of the session.

    Raises ``ValueError`` on a cluster without ``spark.checkpoint.dir``: files written to a
    machine-local folder there would be out of reach of the other machines.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise ValueError(
                f"set spark.checkpoint.dir to a folder that all executors share (master is {master})"
            )
        root = tempfile.mkdtemp(prefix="starhouse-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/starhouse/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, purpose: str = "steps") -> DataFrame:
    """Write ``df`` as Parquet to the shared working folder and return the re-read table.

    Used where a result is consumed twice and must not be recomputed differently (dense keys),
    and between the rounds of iterative algorithms, so that plans stay short and a lost executor
    costs one step. Columns are compressed, and later reads touch only the columns they need.
    The files stay until the working folder is emptied.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, purpose)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
