"""Runnable jobs and reports.  Each public function takes ``(spark, data_dir)``
where ``data_dir`` holds the input tables as ``<name>.parquet``."""
