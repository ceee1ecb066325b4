"""Table sources and sinks: declared-schema Parquet tables, CSV files and typed table writes."""
