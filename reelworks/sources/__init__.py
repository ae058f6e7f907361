"""Data sources and sinks: typed tables, the text export, published tables and scratch storage."""
