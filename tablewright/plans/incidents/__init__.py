"""Clean a CSV export of aircraft wildlife strikes, load it into a fact table and analyse it."""
