"""A media store: its catalogue of artists, albums and tracks, and its customers."""
