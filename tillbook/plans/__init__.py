"""Batch jobs that compose operators, write the results and validate the output."""
