"""Source tables: explicit schemas, readers, CSV hand-over and table storage."""
