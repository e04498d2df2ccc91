"""Readers: base tables, landed polls, staged CSV and live feeds."""
