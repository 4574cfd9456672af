"""Table sources and sinks: Parquet inputs, JSON and CSV folders, and the table store."""
