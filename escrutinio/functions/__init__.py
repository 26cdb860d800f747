"""Column expressions for counts, labels, names, addresses and timestamps."""
