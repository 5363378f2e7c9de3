"""Catalog table definitions, writes, merges and maintenance."""
