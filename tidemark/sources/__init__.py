"""Sources and sinks: Parquet inputs, table stores, CSV exports."""
