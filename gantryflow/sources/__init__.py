"""Data sources and sinks: tables, day files, message feeds and scratch space."""
