"""Jobs over the raw tables. Every public job takes ``(spark, root)``, where ``root`` is the
folder holding one Parquet dataset per table, and returns a DataFrame."""
