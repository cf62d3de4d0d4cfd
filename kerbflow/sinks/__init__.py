"""Output sinks: Parquet tables with idempotent batch writes, the console and Cassandra."""
