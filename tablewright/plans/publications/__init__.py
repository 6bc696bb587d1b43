"""Parse publication XML into normalized tables, then build and analyse fact tables."""
