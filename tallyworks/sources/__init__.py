"""I/O for input tables, CSV, labelled datasets, versioned directories and scratch space."""
