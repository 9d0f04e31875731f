"""Where a job keeps its files.

Jobs never invent a machine-local folder.  Durable intermediate results and
scratch warehouses go under the shared checkpoint folder the cluster names in
``spark.checkpoint.dir``.  Only a session on one machine (a laptop, a test) may
leave that unset; it then uses a folder under ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

made_here: set[str] = set()  # data and scratch folders written by this application; only these may be deleted
_scratch: set[str] = set()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, also set as Spark's checkpoint folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder.

    The folder lasts as long as the application: results are read from it lazily.
    """
    folder = f"{shared_dir(spark)}/aurum/{name}-{uuid.uuid4().hex[:12]}"
    fs, path = hadoop_fs(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    _scratch.add(folder)
    return folder


def is_scratch(path: str) -> bool:
    """Whether ``path`` is a folder from ``run_dir``, or lies in one."""
    return any(path == x or path.startswith(f"{x}/") for x in _scratch)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back, so it is computed once."""
    folder = run_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def saved_model(spark: SparkSession, model):
    """A fitted Spark ML model written to a fresh shared folder and read back, which drops its training summary.

    The summary of a two-class model holds the session, and a session that has used an
    ``Observation`` can't be sent to tasks: every prediction of the model would fail.
    """
    folder = f"{run_dir(spark, 'model')}/fitted"
    model.save(folder)
    return type(model).load(folder)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem serving ``path`` and the path object."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p
