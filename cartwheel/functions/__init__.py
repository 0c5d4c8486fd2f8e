"""Column expressions for dates, money, free text and CSV text."""
