"""Readers, writers and wire formats: files, tables, message topics and search indexes."""
