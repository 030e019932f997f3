"""Census tracts (IRIS)."""

from pyspark.sql import DataFrame

from hexastat.functions.geometry import interior_point
from hexastat.functions.projection import latitude_of, longitude_of
from hexastat.geography.communes import layer, with_hierarchy

# The published name of each tract type: business, housing, miscellaneous, and undivided commune.
TRACT_TYPES = {
    "A": "zone_activite",
    "H": "zone_habitat",
    "D": "zone_divers",
    "Z": "zone_non_iris",
}


def mapped_tracts(contours: DataFrame, communes_df: DataFrame) -> DataFrame:
    """Return one row per tract with its type, geometry, interior point, commune name and administrative hierarchy."""
    type_cases = " ".join(
        f"WHEN '{code}' THEN '{name}'" for code, name in TRACT_TYPES.items()
    )
    centre_col = "iris_centre_geopoint"
    tracts_df = (
        layer(contours, "iris")
        .selectExpr(
            "code AS code_iris_2024",
            "iris AS suffix_iris_2024",
            "nom AS nom_iris",
            "insee_com AS code_commune_2024",
            "contour AS contour_iris",
            f"CASE typ_iris {type_cases} END AS type_iris",
        )
        .withColumn(centre_col, interior_point("contour_iris"))
        .withColumns(
            {
                "iris_longitude": longitude_of(centre_col),
                "iris_latitude": latitude_of(centre_col),
            }
        )
    )
    return with_hierarchy(tracts_df, communes_df, "code_commune_2024")
