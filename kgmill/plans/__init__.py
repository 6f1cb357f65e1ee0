"""Whole runs: each function reads the input tables of one folder and returns a result."""
