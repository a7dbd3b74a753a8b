"""File sinks: delimited text, key/value SequenceFiles and one-line results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GZIP = "org.apache.hadoop.io.compress.GzipCodec"
DEFAULT_CODEC = "org.apache.hadoop.io.compress.DefaultCodec"


def write_delimited(df: DataFrame, path: str, sep: str = ",", single_file: bool = False,
                    mode: str = "overwrite", header: bool = False) -> None:
    """Delimited text. ``single_file`` keeps the frame's order in one part file.

    A single file funnels the rows through one task, so use it for small,
    already reduced results only (top-k lists, per-client totals).
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("sep", sep).option("header", header).csv(path)


def write_sequence_file(df: DataFrame, key: str, value: str, path: str,
                        codec: str = DEFAULT_CODEC) -> None:
    """A compressed Hadoop SequenceFile of text keys and text values.

    The pairs leave the JVM only to be handed to the Hadoop writer; the
    value text is built beforehand with column expressions.
    """
    pairs = df.select(F.col(key).cast("string"), F.col(value).cast("string")).rdd.map(tuple)
    pairs.saveAsSequenceFile(path, compressionCodecClass=codec)


def write_text_lines(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """One text file of the given string column, in the frame's order."""
    df.select(F.col(column).alias("value")).coalesce(1).write.mode(mode).text(path)
