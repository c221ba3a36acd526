"""Column expressions for money, dates, IDs and notes."""
