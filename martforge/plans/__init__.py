"""Warehouse builders, loaders and reports, each a Spark plan."""
