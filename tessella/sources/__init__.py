"""Table readers with declared schemas, de-duplication helpers and file sinks."""
