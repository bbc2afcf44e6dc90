"""Data sources and sinks: input readers, table storage and scratch space."""
