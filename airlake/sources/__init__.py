"""Readers and writers: the given tables, the Parquet lake, staging files,
and the JSON payloads of the history and station-map services."""
