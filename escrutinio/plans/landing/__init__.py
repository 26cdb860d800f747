"""Jobs that ingest units into the landing store, and merge and audit unit files from earlier runs."""
