"""Data quality checks that flag documents and polling tables with invalid or inconsistent counts."""
