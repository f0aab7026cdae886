"""I/O for input tables, downloads, job outputs and tables that support upserts."""
