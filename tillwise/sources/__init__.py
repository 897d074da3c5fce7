"""Reading the source tables and writing stored results."""
