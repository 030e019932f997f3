"""Home sales, consolidated from the lines of the property-transfer register (DVF)."""
