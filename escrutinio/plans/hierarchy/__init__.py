"""Jobs that build the electoral hierarchy's nodes and unit list, and track changes to both."""
