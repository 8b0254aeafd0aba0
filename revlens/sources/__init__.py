"""Sources and sinks: stored tables, uploaded CSV files, posted JSON payloads,
snapshots, workbooks, JDBC and the ingest log."""
