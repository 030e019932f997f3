"""Generic data quality checks that apply to any table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from hexastat.functions.expressions import (
    double_literal,
    aliased_exprs,
    quoted,
    text_literal,
)
from hexastat.operators.joins import union_by_name
from hexastat.sources.raw import RawTables

UNIQUE = "unique"
NOT_NULL = "not_null"


class ColumnRule(NamedTuple):
    """A constraint on a table column: either `UNIQUE` (ignoring nulls) or `NOT_NULL`."""

    table: str
    column: str
    rule: str


def find_rule_violations(tables: RawTables, rules: Sequence[ColumnRule]) -> DataFrame:
    """Return one violation per duplicate value and per column with nulls, with the number of affected rows.

    All rules are evaluated in a single aggregation, and each column is read once even if it has both rules.
    """

    def select_values(table: str, column: str) -> DataFrame:
        labels = {
            rule: text_literal(rule) if (table, column, rule) in rules else "NULL"
            for rule in (NOT_NULL, UNIQUE)
        }
        return tables[table].selectExpr(
            f"{text_literal(table)} AS modele",
            f"{text_literal(column)} AS colonne",
            f"if({quoted(column)} IS NULL, {labels[NOT_NULL]}, {labels[UNIQUE]}) AS regle",
            f"string({quoted(column)}) AS valeur",
        )

    return (
        union_by_name(
            select_values(*table_column)
            for table_column in dict.fromkeys(rule[:2] for rule in rules)
        )
        .filter("regle IS NOT NULL")
        .groupBy("modele", "colonne", "regle", "valeur")
        .agg(*aliased_exprs(nb_lignes="count(*)"))
        .filter("valeur IS NULL OR nb_lignes > 1")
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys, including null keys, with their row count in `nb_lignes`."""
    return (
        df.groupBy(*keys)
        .agg(*aliased_exprs(nb_lignes="count(*)"))
        .filter("nb_lignes > 1")
    )


def find_conflicting_values(
    df: DataFrame, keys: Sequence[str], column: str, alias: str
) -> DataFrame:
    """Return keys with multiple distinct non-null values in `column`, with the distinct count named `alias`."""
    return (
        df.groupBy(*keys)
        .agg(*aliased_exprs(**{alias: f"count(DISTINCT {column})"}))
        .filter(f"{alias} > 1")
    )


def find_count_mismatch(
    df: DataFrame, column: str, expected: int, alias: str
) -> DataFrame:
    """Return one row with the distinct count (named `alias`) and the expected count (`attendu`) if they differ."""
    counts = df.agg(
        *aliased_exprs(
            **{alias: f"count(DISTINCT {column})"}, attendu=f"bigint({expected})"
        )
    )
    return counts.filter(f"{alias} != attendu")


def find_total_mismatches(
    df: DataFrame, keys: Sequence[str], measure: str, is_total: str
) -> DataFrame:
    """Return groups whose detail rows do not sum to their total rows, identified by the `is_total` predicate."""
    sum_exprs = aliased_exprs(
        details=f"sum({measure}) FILTER (WHERE NOT ({is_total}))",
        total=f"sum({measure}) FILTER (WHERE {is_total})",
    )
    return df.groupBy(*keys).agg(*sum_exprs).filter("details != total")


def diff_by_key(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    column: str,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Return keys that are `missing` from `actual`, `new` in it, or whose `column` has `changed` beyond `tolerance`."""
    expected_column = f"{column}_attendu"
    actual_column = f"{column}_obtenu"
    change_type_expr = f"""
        CASE WHEN _actual IS NULL THEN 'missing'
             WHEN _expected IS NULL THEN 'new'
             WHEN ({expected_column} IS NULL) != ({actual_column} IS NULL)
               OR abs({actual_column} - {expected_column}) > {double_literal(tolerance)} THEN 'changed'
        END"""
    return (
        expected.selectExpr(
            *keys, f"{column} AS {expected_column}", "true AS _expected"
        )
        .join(
            actual.selectExpr(*keys, f"{column} AS {actual_column}", "true AS _actual"),
            list(keys),
            "full",
        )
        .selectExpr(
            *keys, f"{change_type_expr} AS ecart", expected_column, actual_column
        )
        .filter("ecart IS NOT NULL")
    )
