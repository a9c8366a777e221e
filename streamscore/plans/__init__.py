"""Composed jobs and the named queries built on them. Every query function
takes ``(spark, folder)``, where ``folder`` holds the input tables as
``<name>.parquet``, and returns a DataFrame."""
