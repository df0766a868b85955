"""Column-level building blocks: parsing, calendar parts, labels, hashing."""
