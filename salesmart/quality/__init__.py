"""Data quality checks and audits for staged orders, facts and customer history."""
