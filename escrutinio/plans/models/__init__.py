"""Estimates and models fitted to the merged results."""
