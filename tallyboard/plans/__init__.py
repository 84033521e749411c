"""Jobs: complete plans from the landed tables to a result DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the landed
tables as ``<name>.parquet``, and returns a DataFrame.
"""
