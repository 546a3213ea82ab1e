"""Transformations that turn source rows into warehouse rows. None of them writes to a table."""
