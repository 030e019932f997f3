"""The commune dimension that every dataset joins to. Districts of the three largest cities count as communes."""

from pyspark.sql import DataFrame

from hexastat.functions.codes import padded
from hexastat.functions.expressions import aliased_exprs
from hexastat.functions.geometry import make_outline, point
from hexastat.functions.parsing import number, piece, rounded_number
from hexastat.operators.graphs import follow_links
from hexastat.operators.ranking import top_k_per_group

# Entity types in the official geographic code (COG). In each pair, the first takes precedence if a code has both.
CURRENT_TYPES = ("commune-actuelle", "arrondissement-municipal")
FORMER_TYPES = ("commune-deleguee", "commune-associee")
PARENT_LEVELS = ("arrondissement", "departement", "region")

PARENT_CODES = tuple(f"code_{level}" for level in PARENT_LEVELS)
PARENT_NAMES = tuple(f"nom_{level}" for level in PARENT_LEVELS)
HIERARCHY = ("nom_commune", *PARENT_CODES, *PARENT_NAMES)


def _deduplicate_by_code(cog: DataFrame, entity_types: tuple[str, str]) -> DataFrame:
    return top_k_per_group(
        cog.filter(f"type_entite IN {entity_types}"),
        ["code"],
        f"type_entite != '{entity_types[0]}'",
    )


def get_current_entities(cog: DataFrame) -> DataFrame:
    """Return one COG row per current commune or district, with the population parsed as an integer."""
    current = _deduplicate_by_code(cog, CURRENT_TYPES).withColumn(
        "population", rounded_number("population")
    )
    return current.withColumnsRenamed({"code": "code_commune", "nom": "nom_commune"})


def communes(cog: DataFrame) -> DataFrame:
    """Return one row per current commune or district, with its population and parent area codes and names."""
    parent_names = cog.filter(f"type_entite IN {PARENT_LEVELS}").groupBy("code")
    parent_names = parent_names.agg(
        *aliased_exprs(names="map_from_entries(collect_set(struct(type_entite, nom)))")
    )
    communes_df = get_current_entities(cog)
    for level in PARENT_LEVELS:
        communes_df = communes_df.join(
            parent_names.toDF(f"code_{level}", level), f"code_{level}", "left"
        )
    return communes_df.selectExpr(
        "code_commune",
        "nom_commune",
        *PARENT_CODES,
        "codes_postaux",
        "population",
        "code_zone",
        *(f"{level}['{level}'] AS nom_{level}" for level in PARENT_LEVELS),
    )


def with_hierarchy(
    df: DataFrame, communes_df: DataFrame, join_key: str = "code_commune"
) -> DataFrame:
    """Add the commune name and parent areas by joining on `join_key`; unmatched rows get nulls."""
    hierarchy = communes_df.selectExpr(f"code_commune AS {join_key}", *HIERARCHY)
    return df.join(hierarchy, join_key, "left").select(*df.columns, *HIERARCHY)


def with_centres(communes_df: DataFrame, cog_poste: DataFrame) -> DataFrame:
    """Add each commune's centre coordinates from the postal file, using the southernmost if there are several."""
    coordinates = {
        "latitude": piece("geopoint", ",", 1),
        "longitude": piece("geopoint", ",", 2),
    }
    centres = (
        cog_poste.withColumns(
            {"code_commune": padded("code_commune_insee"), **coordinates}
        )
        .withColumns({name: number(name) for name in coordinates})
        .dropna(subset=list(coordinates))
        .groupBy("code_commune")
        .agg(*aliased_exprs(centre="min(struct(latitude, longitude))"))
        .selectExpr(
            "code_commune",
            "centre.latitude AS commune_latitude",
            "centre.longitude AS commune_longitude",
        )
    )
    return communes_df.join(centres, "code_commune", "left")


def layer(contours: DataFrame, *layers: str) -> DataFrame:
    """Return the features of the given boundary layers (all by default), with the outline in `contour`."""
    features = contours.filter(contours["couche"].isin(*layers)) if layers else contours
    return features.withColumn("contour", make_outline("geom", "srid")).drop(
        "geom", "srid"
    )


def with_outlines(communes_df: DataFrame, contours: DataFrame) -> DataFrame:
    """Add `commune_contour` and, for districts, `code_ville`: the parent city whose outline contains the district."""
    features = layer(contours).filter("couche != 'iris'")
    city_code_expr = (
        "if(couche = 'arrondissement_municipal', insee_com, NULL) AS code_ville"
    )
    outlines = features.selectExpr(
        "code AS code_commune", "contour AS commune_contour", city_code_expr
    )
    return communes_df.join(outlines, "code_commune", "left")


def mapped_communes(
    cog: DataFrame, cog_poste: DataFrame, contours: DataFrame
) -> DataFrame:
    """Build the published commune table by enriching `communes` with centre points and outlines."""
    communes_df = with_centres(communes(cog), cog_poste)
    communes_df = communes_df.withColumn(
        "commune_centre_geopoint", point("commune_longitude", "commune_latitude")
    )
    return with_outlines(communes_df, contours)


def get_city_districts(cog: DataFrame) -> DataFrame:
    """Map each municipal district (`code_commune`) to its parent city (`code_ville`)."""
    districts = cog.filter("type_entite = 'arrondissement-municipal'")
    return districts.selectExpr(
        "code AS code_commune", "chef_lieu AS code_ville"
    ).distinct()


def resolve_successors(cog: DataFrame) -> DataFrame:
    """Resolve each former code to its current commune through the chain of mergers, with the number of hops."""
    current = cog.filter(f"type_entite IN {CURRENT_TYPES}").select("code")
    mergers = (
        _deduplicate_by_code(cog, FORMER_TYPES)
        .join(current, "code", "left_anti")
        .select("code", "chef_lieu")
    )
    return follow_links(mergers, current).toDF(
        "ancien_code", "code_actuel", "nb_etapes"
    )
