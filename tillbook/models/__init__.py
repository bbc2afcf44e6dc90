"""Models fitted on order lines. Their output is advisory, and they never modify a table."""
