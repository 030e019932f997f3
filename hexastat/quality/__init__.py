"""Data quality checks. Each returns the rows that violate an assumption, so an empty result means it passed."""
