"""Cast DVF lines and quarantine invalid ones, so that a malformed value does not fail the build."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexastat.functions.parsing import iso_date, number
from hexastat.sales.consolidation import NUMERIC_COLUMNS

VALID = "valid"


def with_status(dvf: DataFrame) -> DataFrame:
    """Add a `statut` column: `no_id`, `bad_date`, `bad_number` or `valid`. Null dates and numbers are valid."""
    parsed_columns = {
        "_date": iso_date("date_mutation"),
        **{f"_{name}": number(name) for name in NUMERIC_COLUMNS},
    }
    has_invalid_number = " OR ".join(
        f"({name} IS NOT NULL AND _{name} IS NULL)" for name in NUMERIC_COLUMNS
    )
    status_expr = f"""
        CASE WHEN id_mutation IS NULL THEN 'no_id'
             WHEN date_mutation IS NOT NULL AND _date IS NULL THEN 'bad_date'
             WHEN {has_invalid_number} THEN 'bad_number'
             ELSE '{VALID}'
        END"""
    return (
        dvf.withColumns(parsed_columns)
        .withColumn("statut", F.expr(status_expr))
        .drop(*parsed_columns)
    )


def split_valid_and_quarantined(dvf: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid lines cast to their target types, and the invalid lines unchanged with their `statut`."""
    lines = with_status(dvf)
    # `with_status` has already validated these strings, so cast them without repeating the pattern matching.
    column_types = {"date_mutation": "date", **dict.fromkeys(NUMERIC_COLUMNS, "double")}
    casts = {
        name: F.col(name).try_cast(data_type)
        for name, data_type in column_types.items()
    }
    return lines.filter(f"statut = '{VALID}'").drop("statut").withColumns(
        casts
    ), lines.filter(f"statut != '{VALID}'")
