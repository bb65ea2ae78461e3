"""Named jobs. Each function takes ``(spark, root)``, where ``root`` is a folder holding
the tables as ``<name>.parquet``, and returns a DataFrame without collecting it."""
