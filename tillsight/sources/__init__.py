"""I/O for input tables, CSV exports, job outputs and intermediate tables."""
