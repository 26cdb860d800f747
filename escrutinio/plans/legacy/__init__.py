"""Jobs that process the legacy site's nested JSON documents and HTML pages."""
