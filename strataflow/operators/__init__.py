"""Relational operators: joins, row changes, schema rules and versioned tables."""
