"""I/O for stored tables, input files, the forecast service and databases."""
