"""Column expressions (keys, hashes, dates, names) and the HTML element tree."""
