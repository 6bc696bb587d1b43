"""A store of quarterly customer reports, keyed by year, quarter and customer."""
