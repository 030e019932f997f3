"""Aggregate DVF lines (one per lot or parcel) into one row per home sale.

Each transfer is reduced to a small summary using mergeable aggregates. Spark can therefore partially aggregate
before the shuffle, producing one row per task for a transfer of any size, and streaming state holds the same
summaries that a full batch build computes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexastat.functions.codes import padded
from hexastat.functions.expressions import aliased_exprs
from hexastat.functions.geometry import point
from hexastat.functions.parsing import iso_date, number
from hexastat.geography.communes import with_hierarchy

SALE_KEY = ("millesime", "id_mutation")
NUMERIC_COLUMNS = (
    "valeur_fonciere",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "longitude",
    "latitude",
)

# Sort key whose minimum is a transfer's main home: houses before flats, then surface descending (nulls first),
# then price and location ascending (nulls last). Numeric nulls are replaced with infinities to control their order.
_RANKED_HOME = """
    if(type_local IN ('Maison', 'Appartement'), struct(
        type_local = 'Appartement' AS is_flat,
        coalesce(-surface_reelle_bati, double('-inf')) AS smallness,
        coalesce(valeur_fonciere, double('inf')) AS valeur_fonciere,
        coalesce(longitude, double('inf')) AS longitude,
        coalesce(latitude, double('inf')) AS latitude,
        code_postal IS NULL AS lacks_postal_code,
        code_postal,
        code_commune IS NULL AS lacks_commune,
        code_commune
    ), NULL)"""

_SUMMARY_AGGREGATES = {
    "main_home": f"min({_RANKED_HOME})",
    "total_surface": "sum(surface_reelle_bati)",
    "total_pieces": "sum(nombre_pieces_principales)",
    "has_other_nature": "bool_or(coalesce(nature_mutation != 'Vente', false))",
}

# Optional per-transfer aggregates that callers request by name.
EXTRA_AGGREGATES = {
    "nb_lignes": "count(*)",
    "date_vente": "min(date_mutation)",
    "derniere_livraison": "max(date_livraison)",
    "first_house_parcel": "min(if(type_local = 'Maison', id_parcelle, NULL))",
    "last_house_parcel": "max(if(type_local = 'Maison', id_parcelle, NULL))",
}


def cast_lines(dvf: DataFrame) -> DataFrame:
    """Cast the date and numeric columns of DVF lines. Unparseable values become null."""
    numeric_casts = {name: number(name) for name in NUMERIC_COLUMNS}
    return dvf.withColumns(
        {"date_mutation": iso_date("date_mutation"), **numeric_casts}
    )


def summarize_transfers(dvf: DataFrame, *extra_columns: str) -> DataFrame:
    """Aggregate to one row per transfer, whether or not it currently qualifies as a home sale. Supports streaming."""
    lines = cast_lines(dvf.filter("id_mutation IS NOT NULL")).withColumn(
        "code_postal", padded("code_postal")
    )
    return lines.groupBy(*SALE_KEY).agg(
        *aliased_exprs(
            **_SUMMARY_AGGREGATES,
            **{name: EXTRA_AGGREGATES[name] for name in extra_columns},
        )
    )


def classify_transfers(summaries: DataFrame) -> DataFrame:
    """Map transfer summaries to the sales schema, flagging those that are not home sales as `excluded`.

    A home sale includes a house or a flat and has no line with a transfer type other than a standard sale. Each
    line repeats the price of the whole transfer, so the price is taken from the main home and never summed.
    """
    price_expr = "nullif(main_home.valeur_fonciere, double('inf'))"
    return summaries.selectExpr(
        "make_date(millesime, 1, 1) AS millesime",
        "id_mutation",
        f"{price_expr} AS valeur_fonciere",
        "nullif(main_home.longitude, double('inf')) AS longitude",
        "nullif(main_home.latitude, double('inf')) AS latitude",
        "total_pieces",
        "total_surface",
        "if(main_home.is_flat, 'Appartement', 'Maison') AS type_local",
        "main_home.code_postal",
        "main_home.code_commune",
        f"try_divide({price_expr}, total_surface) AS prix_m2",
        *(name for name in EXTRA_AGGREGATES if name in summaries.columns),
        "main_home IS NULL OR has_other_nature AS excluded",
    )


def build_home_sales(dvf: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per home sale with its main home, totals and price per square metre.

    `extra_columns` names the entries of `EXTRA_AGGREGATES` to include.
    """
    return (
        classify_transfers(summarize_transfers(dvf, *extra_columns))
        .filter("NOT excluded")
        .drop("excluded")
    )


def enrich_sales_with_location(sales: DataFrame, communes_df: DataFrame) -> DataFrame:
    """Add the published location columns: a point geometry and the commune's name and parent areas."""
    enriched = with_hierarchy(
        sales.withColumn("geopoint", point("longitude", "latitude")), communes_df
    )
    return enriched.select(F.expr("* EXCEPT (millesime)"), "millesime")


def sales_table(dvf: DataFrame, communes_df: DataFrame) -> DataFrame:
    """Build the published home sales table."""
    return enrich_sales_with_location(build_home_sales(dvf), communes_df)
