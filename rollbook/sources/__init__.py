"""Data sources: stored tables, Kafka, the schema registry and the synthetic record generator."""
