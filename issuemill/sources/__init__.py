"""Data sources: stored tables, exported catalogs, paginated searches and file streams."""
