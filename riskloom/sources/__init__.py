"""Readers and writers for tables, CSV exports, request logs and persisted state."""
