"""Readers for files, landed API responses, relational databases and the message log."""
