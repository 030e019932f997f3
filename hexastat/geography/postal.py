"""Postal codes and their many-to-many relationship with communes."""

from pyspark.sql import DataFrame

from hexastat.functions.codes import padded, postal_department
from hexastat.functions.expressions import aliased_exprs
from hexastat.operators.graphs import find_linked_groups
from hexastat.operators.ranking import get_nearest_to_centroid


def build_postal_bridge(cog_poste: DataFrame) -> DataFrame:
    """Return the distinct pairs of zero-padded postal code and raw commune code."""
    return (
        cog_poste.withColumn("code_postal", padded("code_postal"))
        .select("code_postal", "code_commune_insee")
        .distinct()
    )


def get_padded_code_pairs(cog_poste: DataFrame) -> DataFrame:
    """Return the zero-padded `code_commune` and `code_postal` of each row."""
    padded_cols = {
        "code_commune": padded("code_commune_insee"),
        "code_postal": padded("code_postal"),
    }
    return cog_poste.withColumns(padded_cols).select(*padded_cols)


def _with_department(df: DataFrame, cog: DataFrame) -> DataFrame:
    departments = cog.filter("type_entite = 'departement'")
    departments = departments.selectExpr(
        "code AS code_departement", "nom AS nom_departement", "code_region"
    ).distinct()
    regions = (
        cog.filter("type_entite = 'region'")
        .selectExpr("code AS code_region", "nom AS nom_region")
        .distinct()
    )
    enriched_df = df.join(departments, "code_departement", "left").join(
        regions, "code_region", "left"
    )
    return enriched_df.select(
        *df.columns, "nom_departement", "code_region", "nom_region"
    )


def infer_postal_departments(cog_poste: DataFrame) -> DataFrame:
    """Return each zero-padded postal code with the département inferred from its digits."""
    codes = get_padded_code_pairs(cog_poste).select("code_postal").distinct()
    return codes.withColumn("code_departement", postal_department("code_postal"))


def postal_codes(cog_poste: DataFrame, cog: DataFrame) -> DataFrame:
    """Return each zero-padded postal code with the codes and names of its département and région."""
    return _with_department(infer_postal_departments(cog_poste), cog)


def central_communes(
    cog_poste: DataFrame, commune_centres: DataFrame, cog: DataFrame
) -> DataFrame:
    """For each raw postal code, select the commune nearest to the centroid of its rows.

    This reduces the many-to-many bridge to a lookup table for data keyed only by postal code.
    """
    members = (
        cog_poste.filter("code_postal IS NOT NULL")
        .groupBy("code_postal", "code_commune_insee")
        .count()
    )
    members = members.join(
        commune_centres,
        members["code_commune_insee"] == commune_centres["code_commune"],
        "left",
    )
    tiebreak = "population DESC NULLS FIRST, code_commune_insee NULLS LAST"
    nearest = get_nearest_to_centroid(
        members,
        ["code_postal"],
        "commune_longitude",
        "commune_latitude",
        "count",
        tiebreak,
    )
    nearest = nearest.selectExpr(
        "code_postal",
        "code_commune AS code_commune_centrale",
        "nom_commune AS nom_commune_centrale",
        "code_departement",
        "mean_y AS latitude_centrale_code_postal",
        "mean_x AS longitude_centrale_code_postal",
    )
    return _with_department(nearest, cog)


def find_cross_border_codes(cog_poste: DataFrame, cog: DataFrame) -> DataFrame:
    """Return postal codes whose communes span several départements or régions, with the count of each."""
    parents = cog.filter("type_entite = 'commune-actuelle'")
    parents = parents.selectExpr(
        "code AS code_commune_insee", "code_departement", "code_region"
    ).distinct()
    return (
        build_postal_bridge(cog_poste)
        .join(parents, "code_commune_insee")
        .groupBy("code_postal")
        .agg(
            *aliased_exprs(
                num_dep="count(DISTINCT code_departement)",
                num_reg="count(DISTINCT code_region)",
            )
        )
        .filter("num_dep > 1 OR num_reg > 1")
    )


def build_zones(cog_poste: DataFrame) -> DataFrame:
    """Assign each commune to a zone: its connected component in the graph of communes and postal codes.

    A zone is the smallest area made up of whole communes and whole postal codes.
    """
    return find_linked_groups(get_padded_code_pairs(cog_poste)).toDF(
        "code_commune", "id_zone", "nb_communes", "nb_codes_postaux"
    )
