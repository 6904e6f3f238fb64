"""Column expressions for keys, dates, text cells, missing values and geographic coordinates."""
