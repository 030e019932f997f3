"""Areas aggregated from communes: départements, planning areas (SCoT) and other map layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hexastat.functions.codes import padded
from hexastat.functions.expressions import aliased_exprs
from hexastat.geography.communes import get_city_districts, get_current_entities, layer
from hexastat.geography.postal import get_padded_code_pairs
from hexastat.operators.joins import join_null_safe
from hexastat.operators.outlines import dissolve, find_shared_borders
from hexastat.operators.ranking import get_dominant_category

_ADMINISTRATIVE_AREAS = "stack(2, 'arrondissement', code_arrondissement, 'region', code_region) AS (niveau, code)"


def merge_outlines(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Dissolve commune outlines into one `contour` per group. Communes must be distinct within each group.

    Input outlines must not overlap, so a district is excluded from any group that also contains its parent city.
    """
    outlines = members.withColumnRenamed("commune_contour", "contour").filter(
        "contour IS NOT NULL"
    )
    partition_by = ", ".join([*keys, "coalesce(code_ville, code_commune)"])
    outlines = outlines.selectExpr(
        "*",
        f"bool_or(code_ville IS NULL) OVER (PARTITION BY {partition_by}) AS has_city",
    )
    return dissolve(
        outlines.filter("code_ville IS NULL OR NOT has_city"), keys, "contour"
    )


def departments(communes_df: DataFrame) -> DataFrame:
    """Aggregate communes to one row per département, with its région and total population.

    Both a city and its districts are summed; to avoid double counting, pass only rows with a null `code_ville`.
    """
    agg_exprs = aliased_exprs(
        nom_departement="min(nom_departement)",
        code_region="min(code_region)",
        nom_region="min_by(nom_region, code_region)",
        population_departement="sum(population)",
    )
    return communes_df.groupBy("code_departement").agg(*agg_exprs)


def mapped_departments(commune_outlines: DataFrame) -> DataFrame:
    """Build the published département table by joining `departments` to the dissolved outlines."""
    join_keys = ["code_departement"]
    outlines = merge_outlines(commune_outlines, join_keys).withColumnRenamed(
        "contour", "contour_departement"
    )
    return join_null_safe(departments(commune_outlines), outlines, join_keys, "left")


_PLAN_KEY = ("scot_code", "siren", "scot_name")


def _get_plan_members(communes_to_scot: DataFrame) -> DataFrame:
    members = communes_to_scot.filter("insee_commune IS NOT NULL").withColumn(
        "code_commune", padded("insee_commune")
    )
    return members.selectExpr(
        "id_scot AS scot_code",
        "siren_epci AS siren",
        "scot AS scot_name",
        "code_commune",
    )


def build_planning_areas(
    communes_to_scot: DataFrame, communes_df: DataFrame
) -> DataFrame:
    """Aggregate communes by planning area code, inter-municipal body (EPCI) and planning area name.

    Each row has its région, département, population and commune count. If a row spans several
    départements, the main one is the most populous across the whole planning area.
    """
    members = _get_plan_members(communes_to_scot).join(
        communes_df, "code_commune", "left"
    )
    areas_df = members.groupBy(*_PLAN_KEY).agg(
        *aliased_exprs(
            code_region="min(code_region)",
            nom_region="min(nom_region)",
            only_code="if(min(code_departement) = max(code_departement), min(code_departement), NULL)",
            only_name="if(min(nom_departement) = max(nom_departement), min(nom_departement), NULL)",
            multi_dpt="coalesce(min(code_departement) != max(code_departement), false)",
            population="sum(population)",
            number_of_communes="count(*)",
        )
    )
    for column in ("code_departement", "nom_departement"):
        most_populous = get_dominant_category(
            members, ["scot_code"], column, "population"
        ).select("scot_code", column)
        areas_df = areas_df.join(most_populous, "scot_code", "left")
    return areas_df.selectExpr(
        *_PLAN_KEY,
        "code_region",
        "nom_region",
        "coalesce(only_code, code_departement) AS code_departement",
        "coalesce(only_name, nom_departement) AS main_departement",
        "multi_dpt",
        "population",
        "number_of_communes",
    )


def mapped_planning_areas(
    communes_to_scot: DataFrame, commune_outlines: DataFrame
) -> DataFrame:
    """Build the published planning area table by joining `build_planning_areas` to the dissolved outlines."""
    members = (
        _get_plan_members(communes_to_scot)
        .distinct()
        .join(commune_outlines, "code_commune")
    )
    outlines = merge_outlines(members, _PLAN_KEY)
    return join_null_safe(
        build_planning_areas(communes_to_scot, commune_outlines),
        outlines,
        _PLAN_KEY,
        "left",
    )


def build_map_layers(commune_outlines: DataFrame, cog_poste: DataFrame) -> DataFrame:
    """Return the dissolved outline and member count of each arrondissement, région and postal code.

    Rows are keyed by `niveau` and `code`.
    """
    postal = (
        get_padded_code_pairs(cog_poste)
        .distinct()
        .selectExpr("code_commune", "'postal'", "code_postal")
    )
    memberships = (
        commune_outlines.selectExpr("code_commune", _ADMINISTRATIVE_AREAS)
        .union(postal)
        .dropna()
    )
    members = memberships.join(
        commune_outlines.filter("commune_contour IS NOT NULL"), "code_commune"
    )
    keys = ["niveau", "code"]
    return (
        members.groupBy(*keys)
        .agg(*aliased_exprs(nb_membres="count(*)"))
        .join(merge_outlines(members, keys), keys)
    )


def get_intermunicipal_links(cog: DataFrame, communes_to_scot: DataFrame) -> DataFrame:
    """Map `code_commune` to `scot_code` and `siren`, without deduplicating. Districts inherit their city's links."""
    direct = _get_plan_members(communes_to_scot).drop("scot_name")
    inherited = direct.withColumnRenamed("code_commune", "code_ville").join(
        get_city_districts(cog), "code_ville"
    )
    return direct.unionByName(inherited.drop("code_ville"))


def build_area_memberships(cog: DataFrame, communes_to_scot: DataFrame) -> DataFrame:
    """Return one row per current commune and area it belongs to: `arrondissement`, `region`, `epci` or `scot`."""
    current = get_current_entities(cog)
    intermunicipal = get_intermunicipal_links(cog, communes_to_scot).join(
        current, "code_commune", "left_semi"
    )
    intermunicipal = intermunicipal.selectExpr(
        "code_commune", "stack(2, 'epci', siren, 'scot', scot_code)"
    )
    return (
        current.selectExpr("code_commune", _ADMINISTRATIVE_AREAS)
        .union(intermunicipal)
        .dropna()
        .distinct()
    )


def compute_commune_borders(contours: DataFrame) -> DataFrame:
    """Return each pair of adjacent communes with the length of their shared border in metres."""
    return find_shared_borders(layer(contours, "commune"), "code", "contour").toDF(
        "code_a", "code_b", "longueur_m"
    )
