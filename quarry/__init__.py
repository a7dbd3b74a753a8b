"""quarry: log, flight, response-model and traffic analytics as Spark jobs.

Every job is a function from DataFrames to a lazy DataFrame, so Catalyst plans
the whole query (pushdown, pruning, partial aggregation, broadcast choice).
Folder-level ``*_job(spark, folder)`` functions read the Parquet tables of one
folder and run the job over them whole.
"""

__all__ = ["session"]
