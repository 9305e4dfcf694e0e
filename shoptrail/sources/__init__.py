"""I/O for feed archives, CSV files, warehouse tables, the database and scratch storage."""
