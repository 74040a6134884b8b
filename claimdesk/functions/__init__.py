"""Column expressions for manually entered cells: text, numbers, dates and cell addresses."""
