"""Sources and sinks: bronze Parquet, delivered CSV files, JDBC staging, the catalog."""
