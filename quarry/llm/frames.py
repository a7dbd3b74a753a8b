"""Small helpers for operators that keep the columns of the tables they are given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.session import ensure_checkpoint_dir, ship_package


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def with_fields(schema: T.StructType, **added: T.DataType) -> T.StructType:
    """``schema`` with further fields at its end; they replace fields of the same names."""
    kept = [f for f in schema.fields if f.name.lower() not in {a.lower() for a in added}]
    return T.StructType(kept + [T.StructField(name, kind) for name, kind in added.items()])


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the cluster's checkpoint folder, so that no lost executor makes it run again."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def prepare(spark: SparkSession) -> None:
    """Let the Python workers import this package."""
    ship_package(spark)
