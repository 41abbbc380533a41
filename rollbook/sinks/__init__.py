"""Output sinks: atomically committed Parquet tables, topics and external systems."""
