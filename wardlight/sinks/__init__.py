"""Writers that keep partitioned Parquet tables up to date and export records."""
