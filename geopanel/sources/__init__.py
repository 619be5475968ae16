"""Readers and writers for raw tables, paginated JSON feeds, GeoJSON and the table store."""
