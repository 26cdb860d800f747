"""Writers for exports, quarantined records, join reports and tables with upsert support."""
