"""Invoices: line amounts, totals and a quantity discount that is written back to the table."""
