"""Output sinks: Parquet tables with idempotent writes, the serving mirror and the catalog."""
