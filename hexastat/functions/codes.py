"""French administrative and postal codes, kept as strings: leading zeros matter and Corsican codes have letters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Postal prefixes whose department code differs from their leading digits, most specific first:
# Corse-du-Sud, Haute-Corse, Saint-Barthélemy, Saint-Martin and Clipperton.
SPECIAL_POSTAL_PREFIXES = {
    "200": "2A",
    "201": "2A",
    "20": "2B",
    "97133": "977",
    "97150": "978",
    "98799": "989",
}

# Overseas departments and collectivities have three-digit codes.
OVERSEAS_PREFIXES = ("97", "98")


def padded(code: str) -> Column:
    """Zero-pad a commune or postal code to 5 characters to restore leading zeros. Longer values are truncated."""
    return F.expr(f"lpad({code}, 5, '0')")


def postal_department(postal_code: str) -> Column:
    """Derive the department code from a zero-padded postal code."""
    special_cases = " ".join(
        f"WHEN startswith({postal_code}, '{prefix}') THEN '{department}'"
        for prefix, department in SPECIAL_POSTAL_PREFIXES.items()
    )
    prefix_length = f"if(left({postal_code}, 2) IN {OVERSEAS_PREFIXES}, 3, 2)"
    return F.expr(f"CASE {special_cases} ELSE left({postal_code}, {prefix_length}) END")
