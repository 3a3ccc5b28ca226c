"""Column expressions for cleaning, parsing and scoring individual values."""
