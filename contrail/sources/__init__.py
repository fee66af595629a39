"""Sources and sinks: on-time CSV files, the staged Parquet table, and the
durable status store of the flight-status feed."""
