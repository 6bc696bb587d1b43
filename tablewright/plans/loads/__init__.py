"""Data loads that span multiple domains."""
