"""Intermediate results that outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopstream.session import checkpoint_root, job_folder


def stored(df: DataFrame) -> DataFrame:
    """The rows of df, computed once and kept in the folder that `spark.checkpoint.dir` names."""
    spark = df.sparkSession
    checkpoint_root(spark, create_if_unset=spark.sparkContext.master.split("[")[0] == "local")
    return df.checkpoint()


def kept_table(df: DataFrame, name: str) -> DataFrame:
    """The rows of df as a Parquet table in the same folder; its size on disk is known to the joins that use it."""
    spark = df.sparkSession
    folder = job_folder(spark, name, create_if_unset=spark.sparkContext.master.split("[")[0] == "local")
    df.write.mode("overwrite").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
