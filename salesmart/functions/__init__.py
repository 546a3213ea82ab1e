"""Column expressions: text parsing, money arithmetic and date keys."""
