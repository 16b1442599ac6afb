"""Session settings and the shared work folder.

Jobs that write tables or cut lineage put their output under the folder the
cluster names in ``spark.checkpoint.dir``; it must be shared storage that
every executor can reach, so a lost executor never takes written data with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "taxonspark", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registering it with the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set: jobs that write tables or cut lineage need a shared folder")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/taxonspark-output/{job}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str = "stage", made: list[str] | None = None) -> DataFrame:
    """Write a result once as Parquet under the shared checkpoint folder and return a scan of it.

    This cuts the lineage like a reliable checkpoint, but computes the plan
    only once (a checkpoint of an uncached plan computes it twice), and the
    columnar files are cheap to scan in later stages. A lost executor cannot
    take the data with it, since the folder is shared storage.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, f"materialized/{label}")
    df.write.mode("errorifexists").parquet(path)
    if made is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_own_outputs(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders that the calling job wrote itself earlier in the same run.

    Only for intermediates the job has superseded; never for a path that came
    from an argument, a setting or the data.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in paths:
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        jpath.getFileSystem(conf).delete(jpath, True)
