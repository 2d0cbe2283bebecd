"""Readers, line parsers, writers and table storage."""
