"""Ready-to-run jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of parquet tables named ``<table>.parquet``.  Jobs
that write a table write it under the session's shared checkpoint folder and
return the written table.
"""
