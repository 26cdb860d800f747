"""Jobs that process the stacked (long-format) tables `vote_rows` and `turnout_rows`."""
