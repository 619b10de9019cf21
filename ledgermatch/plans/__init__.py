"""Named jobs. Each public function takes ``(spark, data_dir)`` - the folder
holding the trade tables as ``<name>.parquet`` - and returns the job's result as a
lazy DataFrame. Jobs that load ledgers or publish alerts also write their outputs
under a fresh run folder in the session's shared folder (``spark.checkpoint.dir``).
"""
