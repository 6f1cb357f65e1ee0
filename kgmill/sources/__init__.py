"""Readers for dumps, statement files, entity JSON and SQL dumps, and writers."""
