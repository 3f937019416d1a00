"""Column expressions: hashing, distances and text splitting rules."""
