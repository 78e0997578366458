"""Sources and sinks: the Parquet input tables, the sensor CSV directory, the matrix CSV hand-off,
JDBC tables and file-system helpers for the tables this library writes."""
