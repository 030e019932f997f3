"""Spatial queries on sales: bounding-box lookups and point-in-polygon joins to tracts and communes."""

from pyspark.sql import DataFrame

from hexastat.functions.expressions import double_literal, aliased_exprs
from hexastat.functions.projection import to_lambert_93, require_lambert_93
from hexastat.geography.communes import layer
from hexastat.operators.containment import with_containing_shapes
from hexastat.operators.grid import join_within_boxes, prefilter_by_boxes
from hexastat.sales.consolidation import SALE_KEY

_BOX_LIMITS = {"longitude": ("west", "east"), "latitude": ("south", "north")}
_LOOKUP_CELL_DEGREES = 0.05


def build_boxes_around_seats(
    cog: DataFrame, centred_communes: DataFrame, half_side: float = 0.05
) -> DataFrame:
    """Build a bounding box extending `half_side` degrees each way from the centre of each department's seat."""
    offset = double_literal(half_side)
    seats = (
        cog.filter("type_entite = 'departement'")
        .selectExpr("code", "chef_lieu AS code_commune")
        .distinct()
    )
    return seats.join(
        centred_communes.filter("commune_latitude IS NOT NULL"), "code_commune"
    ).selectExpr(
        "code AS code_departement",
        f"commune_longitude - {offset} AS west",
        f"commune_longitude + {offset} AS east",
        f"commune_latitude - {offset} AS south",
        f"commune_latitude + {offset} AS north",
    )


def aggregate_sales_by_box(
    stored_sales: DataFrame, boxes: DataFrame, key: str
) -> DataFrame:
    """Compute the sale count and mean price per m2 for each box (`key`, `west`, `east`, `south`, `north`)."""
    points = prefilter_by_boxes(stored_sales, boxes, _BOX_LIMITS).select(
        *_BOX_LIMITS, "prix_m2"
    )
    box_sales = join_within_boxes(points, boxes, _BOX_LIMITS, _LOOKUP_CELL_DEGREES)
    box_sales = box_sales.groupBy(key).agg(
        *aliased_exprs(nb_ventes="count(*)", prix_m2_moyen="avg(prix_m2)")
    )
    return boxes.select(key).join(box_sales, key, "left").fillna(0, "nb_ventes")


def _with_containing_codes(sales: DataFrame, shapes: DataFrame) -> DataFrame:
    projected = sales.withColumns(to_lambert_93("longitude", "latitude"))
    return with_containing_shapes(
        projected,
        shapes.withColumn("contour", require_lambert_93("contour")),
        "code",
        "contour",
    )


def with_tract(sales: DataFrame, contours: DataFrame) -> DataFrame:
    """Add `code_iris`, the tract containing the sale regardless of its declared commune, or null if none matches."""
    located = _with_containing_codes(sales, layer(contours, "iris"))
    return located.selectExpr(*sales.columns, "array_min(containing) AS code_iris")


def find_sales_outside_commune(sales: DataFrame, contours: DataFrame) -> DataFrame:
    """Return sales located outside their declared commune, with the commune that contains them, if any."""
    shapes = layer(contours).filter("couche != 'iris'")
    shape_codes = shapes.selectExpr("code AS code_commune")
    candidates = sales.dropna(subset=["longitude", "latitude"]).join(
        shape_codes, "code_commune", "left_semi"
    )
    located = _with_containing_codes(
        candidates, shapes.selectExpr("struct(code, couche) AS code", "contour")
    )
    actual_commune_expr = (
        "array_min(filter(containing, shape -> shape.couche = 'commune').code)"
    )
    mismatched = located.filter("NOT array_contains(containing.code, code_commune)")
    return mismatched.selectExpr(
        *SALE_KEY, "code_commune", f"{actual_commune_expr} AS code_commune_trouvee"
    )
