"""Sources and sinks: write to a fresh folder, read back, compare with the rows written."""

from __future__ import annotations

import os

from pyspark.sql import functions as F


def test_delimited_single_ordered_file(spark, tmp_path):
    from quarry.sinks.files import write_delimited
    df = spark.range(100).select(F.col("id"), (F.col("id") % 7).alias("k")).orderBy(F.desc("id"))
    write_delimited(df, str(tmp_path / "o"), sep="\t", single_file=True)
    parts = [p for p in os.listdir(tmp_path / "o") if p.startswith("part-")]
    assert len(parts) == 1
    lines = (tmp_path / "o" / parts[0]).read_text().splitlines()
    assert [int(x.split("\t")[0]) for x in lines] == list(range(99, -1, -1))
