"""Column expressions: dates, money, points and distances, text keys."""
