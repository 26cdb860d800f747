"""Jobs that transform list and result documents into tables and reports."""
