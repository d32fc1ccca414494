"""Sources and sinks for tracker tables: Parquet exports, job outputs, CSV dumps and databases."""
