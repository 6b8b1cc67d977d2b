"""Relational building blocks: scans, airports and reports, each a DataFrame-to-DataFrame function."""
