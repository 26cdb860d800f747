"""Jobs that plan and monitor the crawl. None of them downloads anything."""
