"""Relational building blocks the jobs compose: joins, daily series, user counts, writes, checks."""
