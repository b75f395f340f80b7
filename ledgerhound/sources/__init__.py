"""Readers and writers for feeds, tables, databases and report files."""
