"""Readers and writers for tables, extracts and exports, plus the shared workspace directory."""
