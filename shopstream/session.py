"""Session settings shared by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall time, adaptive execution (runtime
# broadcast of small join sides, skew-join splitting, partition coalescing).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app: str = "shopstream",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = (SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime settings to an existing session."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession, create_if_unset: bool | None = None) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to reliable shared storage.  Where it is unset, a fresh scratch folder is made and
    registered only if ``create_if_unset`` is true, which by default holds for local masters alone.
    """
    if create_if_unset is None:
        create_if_unset = spark.sparkContext.master.split("[")[0] == "local"
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        if not create_if_unset:
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for "
                               "checkpoints and intermediate tables")
        root = tempfile.mkdtemp(prefix="shopstream-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.removeprefix("file:")


def job_folder(spark: SparkSession, name: str, create_if_unset: bool | None = None) -> str:
    """A new, unique folder for one run of a job under the checkpoint root."""
    root = checkpoint_root(spark, create_if_unset=create_if_unset)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of df, computed once and kept under the checkpoint root, where they outlive a lost executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
