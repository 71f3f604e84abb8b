"""Jobs: operators bound to the landed tables under a data root.

Each job takes ``(spark, data_root)`` and returns a DataFrame.  Jobs that must
persist or write intermediate tables put them under the session's shared
checkpoint folder (``spark.checkpoint.dir``).
"""
