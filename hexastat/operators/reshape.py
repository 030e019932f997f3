"""Pivot, unpivot and roll up tables."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexastat.functions.expressions import aliased_exprs, quoted, text_literal

MAX_PIVOT_VALUES = 2_000


def get_pivot_values(
    df: DataFrame, pivot_col: str, limit: int = MAX_PIVOT_VALUES
) -> list[str]:
    """Return a column's sorted distinct non-null values, raising `ValueError` if there are more than `limit`."""
    rows = (
        df.select(pivot_col)
        .dropna()
        .distinct()
        .orderBy(pivot_col)
        .limit(limit + 1)
        .collect()
    )
    if len(rows) > limit:
        raise ValueError(
            f"{pivot_col} has more than {limit} distinct values, too many to become columns"
        )
    return [row[0] for row in rows]


def pivot_sums(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    prefixes: Mapping[str, str],
    values: Sequence[str] | None = None,
    reserved: Iterable[str] = (),
) -> DataFrame:
    """Group by `keys` and pivot on the string column `pivot_col`, summing each measure in `prefixes`.

    `values` are inferred from the data if omitted. Empty sums are 0. Output columns are named with the measure's
    prefix followed by the value. Duplicate or `reserved` names get a numeric suffix and, as in Spark, are compared
    case-insensitively. Column metadata stores the original measure and value.
    """
    values = get_pivot_values(df, pivot_col) if values is None else values
    used_names = {name.lower() for name in (*keys, *reserved, "")}
    aggregations = []
    for measure, prefix in prefixes.items():
        for value in values:
            total = F.expr(
                f"coalesce(sum({measure}) FILTER (WHERE {pivot_col} = {text_literal(value)}), 0)"
            )
            name = _make_unique_name(prefix + value, used_names)
            used_names.add(name.lower())
            aggregations.append(
                total.alias(name, metadata={"measure": measure, "value": value})
            )
    return (
        df.groupBy(*keys).agg(*aggregations)
        if aggregations
        else df.select(*keys).distinct()
    )


def _make_unique_name(base_name: str, used_names: set[str]) -> str:
    name, suffix = base_name, 1
    while name.lower() in used_names:
        suffix += 1
        name = f"{base_name} ({suffix})"
    return name


def unpivot_measures(
    wide_df: DataFrame, pivot_col: str, measures: Sequence[str]
) -> DataFrame:
    """Unpivot `pivot_sums` output to one row per input row and pivot value, with `pivot_col` and measure columns."""
    pivoted_fields = [field for field in wide_df.schema if "measure" in field.metadata]
    # Replace data-derived column names with safe aliases before using them in SQL expressions.
    safe_names = {
        field.name: f"_cell_{index}" for index, field in enumerate(pivoted_fields)
    }
    column_lookup = {
        (field.metadata["value"], field.metadata["measure"]): safe_names[field.name]
        for field in pivoted_fields
    }
    values = list(dict.fromkeys(value for value, _ in column_lookup))
    arrays = [f"array({', '.join(map(text_literal, values))})"]
    arrays += [
        f"array({', '.join(column_lookup[value, measure] for value in values)})"
        for measure in measures
    ]
    fields = ", ".join(
        [f"{pivot_col}: string", *(f"{measure}: double" for measure in measures)]
    )
    records = f"cast(arrays_zip({', '.join(arrays)}) AS array<struct<{fields}>>)"
    return (
        wide_df.withColumnsRenamed(safe_names)
        .selectExpr("*", f"inline({records})")
        .drop(*safe_names.values())
    )


def roll_up(
    df: DataFrame, parent_keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the measures per parent area, dropping rows with a null parent key."""
    sums = {measure: f"sum({quoted(measure)})" for measure in measures}
    return (
        df.dropna(subset=list(parent_keys))
        .groupBy(*parent_keys)
        .agg(*aliased_exprs(**sums))
    )


def find_multi_valued_keys(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Return keys with multiple distinct non-null values and a sorted array of them, with null last if present."""
    groups = df.groupBy(key).agg(
        *aliased_exprs(
            _known=f"sort_array(collect_set({value_col}))",
            _null=f"bool_or({value_col} IS NULL)",
        )
    )
    return groups.filter("size(_known) > 1").selectExpr(
        key, f"if(_null, concat(_known, array(NULL)), _known) AS {output_col}"
    )
