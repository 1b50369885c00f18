"""Sources and sinks: Parquet tables, header CSV files, the prediction store and the rating topic."""
