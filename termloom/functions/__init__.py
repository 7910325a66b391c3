"""Column expressions for text, numbers, dates and the text layouts of an index."""
