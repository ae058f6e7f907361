"""Column expressions for text, timestamps, money and export value formats."""
