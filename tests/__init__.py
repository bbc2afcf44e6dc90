"""Library tests. All rows, names and addresses they generate are synthetic."""
