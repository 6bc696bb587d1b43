"""Integrity checks over the input tables, which either abort a job or quarantine rows."""
