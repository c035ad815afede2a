"""Read raw tables and workbooks, and publish result tables."""
