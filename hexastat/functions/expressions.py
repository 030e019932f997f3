"""Small helpers for writing Spark SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_exprs(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument for `select` or `agg`: `aliased_exprs(nb_ventes="count(*)")`."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots, spaces and accents are treated as part of the identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Format text as a SQL string literal, escaping punctuation to prevent SQL injection."""
    escaped = (
        c if c.isalnum() or c in " _-" or not c.isascii() else f"\\u{ord(c):04x}"
        for c in text
    )
    return "'" + "".join(escaped) + "'"


def double_literal(value: float) -> str:
    """Format a number as a SQL double literal. Without the `D` suffix, Spark would parse it as a decimal."""
    return f"{float(value)!r}D"
