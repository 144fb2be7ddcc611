"""Sources and sinks: Parquet tables, landed delimited lines, requests, catalog."""
