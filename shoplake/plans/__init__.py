"""Jobs over a folder of shop tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""
