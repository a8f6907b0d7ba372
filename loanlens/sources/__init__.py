"""Readers and writers: raw credit tables, CSV exchange, scoring requests."""
