"""Topic-shaped outputs.

A pipeline output is a DataFrame with a ``key`` column and payload columns.
Sinks write each output under ``<out_dir>/<topic>``; a routed DataFrame that
carries an ``output`` column is written in one pass with ``partitionBy`` so
every output comes from a single read of the input.  ``kafka_records``
shapes any output as Kafka ``key``/``value`` strings for the Kafka sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.codec import WIRE_TIME_FORMAT


def kafka_records(df: DataFrame, value_columns: dict[str, Column | str], key: str = "key") -> DataFrame:
    """``key``/``value`` rows where value is the payload as wire JSON (nulls kept)."""
    payload = F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(n)
                         for n, c in value_columns.items()])
    return df.select(F.col(key).alias("key"),
                     F.to_json(payload, {"ignoreNullFields": "false",
                                         "timestampFormat": WIRE_TIME_FORMAT,
                                         "timestampNTZFormat": WIRE_TIME_FORMAT}).alias("value"))


def write_topic(df: DataFrame, out_dir: str, topic: str, mode: str = "overwrite") -> None:
    """Write one output to its topic folder (parquet)."""
    df.write.mode(mode).parquet(f"{out_dir.rstrip('/')}/{topic}")


def write_routed(df: DataFrame, out_dir: str, name: str, route_column: str = "output",
                 mode: str = "overwrite") -> None:
    """Write every route of a routed DataFrame in one job, one folder per route."""
    df.write.mode(mode).partitionBy(route_column).parquet(f"{out_dir.rstrip('/')}/{name}")


def labelled(df: DataFrame, label: str) -> DataFrame:
    """Rows rendered as ``label: json`` lines, the form of the debug print sink."""
    return df.select(F.concat(F.lit(f"{label}: "), F.to_json(F.struct(*df.columns))).alias("line"))


def write_labelled(df: DataFrame, out_dir: str, label: str) -> None:
    """Every row as a labelled line of text, in the folder ``printed/<label>``."""
    labelled(df, label).write.mode("overwrite").text(f"{out_dir.rstrip('/')}/printed/{label}")
