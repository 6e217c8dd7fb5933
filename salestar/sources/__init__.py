"""Declared schemas, readers and writers: input tables, CSV files and drops, curated star tables."""
