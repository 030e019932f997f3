"""Impute missing sale coordinates from the parcel, street or commune."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hexastat.functions.expressions import aliased_exprs
from hexastat.functions.sphere import HAS_VALID_COORDINATES
from hexastat.operators.joins import union_by_name
from hexastat.operators.skew import salted_left_join
from hexastat.sales.consolidation import SALE_KEY, build_home_sales, cast_lines
from hexastat.storage.scratch import materialize

# DVF uses (0, 0) as a placeholder for some unknown coordinates.
IS_USABLE = (
    f"coalesce({HAS_VALID_COORDINATES} AND NOT (longitude = 0 AND latitude = 0), false)"
)

# Fallback coordinate sources and their join keys, most precise first.
FALLBACK_JOIN_KEYS = {
    "parcel": ("id_parcelle",),
    "street": ("code_commune", "adresse_code_voie"),
}


def get_most_frequent_points(typed_lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most frequent valid point per key, breaking ties by lowest longitude, then lowest latitude."""
    point_counts = (
        typed_lines.filter(IS_USABLE)
        .dropna(subset=list(keys))
        .groupBy(*keys, "longitude", "latitude")
        .count()
    )
    most_frequent = point_counts.groupBy(*keys).agg(
        *aliased_exprs(best="min(struct(-count, longitude, latitude))")
    )
    return most_frequent.select(*keys, "best.longitude", "best.latitude")


def geocode_sales(dvf: DataFrame, communes_with_centres: DataFrame) -> DataFrame:
    """Return the `longitude`, `latitude` and coordinate source (`origine`) of each home sale.

    Sources, in priority order:

    - `own`: the sale's coordinates, if valid.
    - `parcel`, then `street`: the most frequent point of a parcel or street that one of the sale's homes is on.
      If several match, the lowest key is used.
    - `commune`: the centre of the sale's commune.
    - `none`: no coordinates were found.

    Parcel and street points are computed from all lines, regardless of vintage or transfer type.
    """
    lines = cast_lines(dvf)
    sales = materialize(
        build_home_sales(dvf).select(*SALE_KEY, "code_commune", "longitude", "latitude")
    )
    sales_to_geocode = sales.filter(f"NOT {IS_USABLE}").drop("longitude", "latitude")
    join_columns = [key for keys in FALLBACK_JOIN_KEYS.values() for key in keys]
    homes = dvf.filter("type_local IN ('Maison', 'Appartement')")
    homes = homes.selectExpr(
        "make_date(millesime, 1, 1) AS millesime", "id_mutation", *join_columns
    ).distinct()
    homes = materialize(homes.join(sales_to_geocode, list(SALE_KEY), "left_semi"))

    centres = communes_with_centres.selectExpr(
        "code_commune", "commune_longitude", "commune_latitude"
    )
    fallbacks = [
        (source, keys, homes, get_most_frequent_points(lines, keys))
        for source, keys in FALLBACK_JOIN_KEYS.items()
    ]
    fallbacks.append(
        (
            "commune",
            ["code_commune"],
            sales_to_geocode,
            centres.toDF("code_commune", "longitude", "latitude"),
        )
    )
    candidates = [
        salted_left_join(target_df, lookup_df, keys, spread_by=SALE_KEY)
        .filter("longitude IS NOT NULL")
        .selectExpr(
            *SALE_KEY,
            f"struct({priority}, array({', '.join(keys)}), longitude, latitude, '{source}' AS origine) AS offer",
        )
        for priority, (source, keys, target_df, lookup_df) in enumerate(fallbacks)
    ]
    best_matches = (
        union_by_name([*candidates, sales_to_geocode.select(*SALE_KEY)])
        .groupBy(*SALE_KEY)
        .agg(*aliased_exprs(best="min(offer)"))
    )
    imputed = best_matches.selectExpr(
        *SALE_KEY, "best.longitude", "best.latitude", "coalesce(best.origine, 'none')"
    )
    return (
        sales.filter(IS_USABLE)
        .selectExpr(*SALE_KEY, "longitude", "latitude", "'own' AS origine")
        .union(imputed)
    )
