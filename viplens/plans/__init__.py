"""Batch jobs over a tables folder: one function per report, `(spark, tables_dir, ...)`.

Each returns a lazy DataFrame (a few validate the small dimensions eagerly).
The tables folder holds `action_log.parquet`, `ip_ranges.parquet`,
`vip_user.parquet`, `topic_offset.parquet` and `vip_increment_analysis.parquet`.
"""
