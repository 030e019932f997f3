"""Mix sources to target weights by capped water-filling, using full epochs plus a seeded sample for the remainder."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexastat.functions.expressions import double_literal, aliased_exprs
from hexastat.llm.frames import (
    column,
    skew_join,
    temp_column_name,
    materialize_step,
    with_struct_fields,
    with_running_total,
)

Weights = Mapping[str | None, float] | DataFrame


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. The target size is `share` times the corpus size, with each source capped at `max_epochs`."""

    share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0
    id_col: str = "doc_id"
    source_col: str = "source"


def build_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3), source_col: str = "source"
) -> DataFrame:
    """Assign weights from `cycle` round-robin to the sources in code point order, with the null source last."""
    sources = docs.select(column(source_col).cast("string").alias("source")).distinct()
    ranked = with_running_total(sources, [], [F.asc_nulls_last("source")], F.lit(1))
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select(
        "source",
        weights[((F.col("running") - 1) % len(cycle)).cast("int")].alias("weight"),
    )


def with_repetitions(
    docs: DataFrame, size: Column, weights: Weights, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add `source_size` and `target`, both in units of `size`, and the number of `copies` of each row in the mix.

    `weights` is a source-to-weight mapping or a DataFrame of those two columns. The total size is allocated by
    weight. Sources that would exceed `max_epochs` are capped, and the excess is redistributed until none exceeds
    its cap. Each row gets one copy per full epoch of its source. For the fractional epoch, rows get an extra copy
    in seeded order while that moves the source closer to its target, so the error is at most half a document.

    Null is treated as a regular source. Sources with no positive weight or with zero size are excluded from the
    mix. A null size counts as 0, and documents are never truncated. Rows of a source that share an id, including a
    null id, are sampled together as one document. If the caps make the total size unreachable, every weighted source
    is used up to its cap. Existing columns with the output names are overwritten, empty input produces empty
    output, and results are independent of partitioning.
    """
    docs_with_quotas, plan, temp_cols = _plan_mix(docs, size, weights, config)
    return with_struct_fields(docs_with_quotas, plan).drop(*temp_cols)


def mix_sources(
    docs: DataFrame, size: Column, weights: Weights, config: MixConfig = MixConfig()
) -> DataFrame:
    """Emit each row unchanged, once for each of the `copies` computed by `with_repetitions`."""
    docs_with_quotas, plan, temp_cols = _plan_mix(docs, size, weights, config)
    copy_col = temp_column_name()
    return docs_with_quotas.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(True), plan["copies"]))
    ).drop(copy_col, *temp_cols)


def with_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a `target` size to `sources`, a materialized DataFrame with `source_size` and `weight` columns."""
    cap = f"{double_literal(config.max_epochs)} * source_size"
    level = 0.0
    while True:
        is_capped = f"weight * {double_literal(level)} >= {cap}"
        agg_exprs = (
            "sum(source_size)",
            f"sum(if({is_capped}, {cap}, 0))",
            f"sum(if({is_capped}, 0, weight))",
        )
        total_size, capped_size, uncapped_weight = sources.selectExpr(
            *agg_exprs
        ).first()
        next_level = (
            (config.share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.select(
                "*",
                *aliased_exprs(
                    target=f"least(weight * {double_literal(level)}, {cap})"
                ),
            )
        level = next_level


def _plan_mix(
    docs: DataFrame, size: Column, weights: Weights, config: MixConfig
) -> tuple[DataFrame, Column, list[str]]:
    """Return the rows joined to their source quotas, a struct of output fields, and the temporary columns to drop."""
    if not isinstance(weights, DataFrame):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = docs.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
    # Wrap the source in an array to make the join key null-safe.
    weights = weights.toDF("source", "weight").selectExpr(
        "array(string(source)) AS source", "weight"
    )
    source = F.array(column(config.source_col).cast("string"))
    sample_key = F.xxhash64(F.lit(config.seed), column(config.id_col))
    sample_units = docs.select(
        source.alias("source"),
        sample_key.alias("draw"),
        F.coalesce(size, F.lit(0)).alias("size"),
    )
    sample_units = materialize_step(
        sample_units.groupBy("source", "draw").agg(
            *aliased_exprs(size="sum(size)", rows="count(*)")
        )
    )

    sources = sample_units.groupBy("source").agg(
        *aliased_exprs(source_size="sum(size)", rows="sum(rows)")
    )
    weights = weights.groupBy("source").agg(
        *aliased_exprs(weight="greatest(double(sum(weight)), 0)")
    )
    targets = with_source_targets(
        materialize_step(sources.join(weights, "source", "left").fillna(0, "weight")),
        config,
    )
    targets = targets.select(
        "*",
        *aliased_exprs(
            epochs="int(coalesce(floor(try_divide(target, source_size)), 0))"
        ),
    )

    running_totals = with_running_total(
        sample_units.drop("rows"), ["source"], [F.col("draw")], F.col("size")
    )
    is_sampled = "running - size / 2 < target - epochs * source_size"
    sampled = skew_join(running_totals, targets, ["source"], "rows").filter(is_sampled)
    quotas = materialize_step(
        targets.join(
            sampled.groupBy("source").agg(*aliased_exprs(last_draw="max(draw)")),
            "source",
            "left",
        )
    )

    key_col, row_count_col, quota_col = temp_cols = [
        temp_column_name() for _ in range(3)
    ]
    quotas = quotas.select("source", "rows", F.struct("*")).toDF(*temp_cols)
    copies = F.col(quota_col)["epochs"] + F.when(
        sample_key <= F.col(quota_col)["last_draw"], 1
    ).otherwise(0)
    plan = F.struct(
        f"{quota_col}.source_size", f"{quota_col}.target", copies.alias("copies")
    )
    return (
        skew_join(docs.withColumn(key_col, source), quotas, [key_col], row_count_col),
        plan,
        temp_cols,
    )
