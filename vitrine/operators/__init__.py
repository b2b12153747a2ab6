"""Table-in, table-out DataFrame jobs."""
