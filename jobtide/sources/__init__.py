"""Readers for stored tables, saved listing pages and message topics."""
