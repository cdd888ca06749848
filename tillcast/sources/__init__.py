"""Readers and writers for tables, CSV folders, topics, schemas and databases."""
