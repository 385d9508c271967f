"""Writers for partitioned Parquet tables, CSV output folders and the report database."""
