"""Readers and writers for input tables, topics, JSON folders, cursors and streaming tables."""
