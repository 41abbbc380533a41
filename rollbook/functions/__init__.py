"""Column expressions for Avro frames, strict JSON, date handling and text normalization."""
