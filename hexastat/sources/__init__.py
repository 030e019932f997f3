"""Data ingestion: CSV, JSON and shapefile readers, the loader, and the raw tables that models read."""
