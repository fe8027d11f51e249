"""Jobs that export, ingest and audit weekly batches stored as directories of CSV files."""
