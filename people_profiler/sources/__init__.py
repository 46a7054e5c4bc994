"""Reading and writing: input tables, the dataset store, scans of stored lines, CSV export and the report store."""
