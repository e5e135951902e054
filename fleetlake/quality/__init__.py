"""Data quality reports on source data issues and the records the star schemas would silently drop as a result."""
