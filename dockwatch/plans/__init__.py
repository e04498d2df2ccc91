"""Runnable jobs: read a folder of tables, run an operator, write or return the result."""
