"""Column expressions: text cleaning, tokenising, splitting, vectors, messages."""
