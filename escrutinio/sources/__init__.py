"""Readers for the landed tables and the JSON, XML, HTML and CSV payloads they contain."""
