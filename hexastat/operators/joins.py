"""Join and union helpers shared by the models.

The territorial models use no broadcast hints: Spark broadcasts a side only when its size is below the session's
threshold, and otherwise shuffles it and splits the hot keys.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexastat.functions.expressions import quoted


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join. Each join key column appears once in the output."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    first, *rest = dfs
    if not rest:
        return first
    # Spark reanalyses the plan after each union, so build a balanced tree instead of a linear chain.
    middle = len(rest) // 2
    return union_by_name([first, *rest[:middle]]).unionByName(
        union_by_name(rest[middle:]), allowMissingColumns=True
    )
