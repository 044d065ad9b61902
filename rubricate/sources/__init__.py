"""Readers for exported tables and the raw JSON responses they are derived from."""
