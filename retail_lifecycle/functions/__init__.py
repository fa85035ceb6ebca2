"""Column helpers: exact ratios, calendar months, row rules, join sizing."""
