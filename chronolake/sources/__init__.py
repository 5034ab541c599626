"""Sources and sinks: Parquet tables, landed CSV lines, CSV export and published histories."""
