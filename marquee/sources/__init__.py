"""Sources and sinks: Parquet tables, delimited text, delivered-line parsing, CSV and partitioned writes, checkpoints."""
