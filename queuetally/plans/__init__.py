"""Jobs that modify tables: loading, landing, extraction and maintenance."""
