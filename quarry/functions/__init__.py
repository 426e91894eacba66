"""Column-level helpers: keyed hashing, time parsing, text patterns, stemming."""
