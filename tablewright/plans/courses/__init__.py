"""Course authors: a keyed table with integrity constraints and an audit trail of changes."""
