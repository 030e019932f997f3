"""DuckDB reference implementations of the scalar functions.

Each package has an `sql` module that defines the expected output of its jobs in deliberately naive SQL. The
tests run those queries in DuckDB and compare the results; no job uses them.
"""

import math


def number(text: str, data_type: str = "DOUBLE") -> str:
    """Return SQL that strictly parses a number; malformed values become null."""
    is_number = f"regexp_full_match({text}, ' *-?[0-9]{{1,12}}([.][0-9]+)? *')"
    return f"CAST(CASE WHEN {is_number} THEN {text} END AS {data_type})"


def rounded_number(text: str) -> str:
    """Return SQL that parses a number and rounds it to an integer, half away from zero."""
    return f"CAST(round({number(text, 'DECIMAL(38, 24)')}) AS BIGINT)"


def french_number(text: str) -> str:
    """Return SQL that parses a number, accepting a decimal comma."""
    return number(f"replace({text}, ',', '.')", "DECIMAL(20, 6)")


def iso_date(text: str) -> str:
    """Return SQL that parses a valid calendar date in `yyyy-MM-dd` format."""
    is_iso = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"TRY_CAST(CASE WHEN {is_iso} THEN {text} END AS DATE)"


def haversine_distance(left: str, right: str) -> str:
    """Return SQL for the haversine distance in metres between two rows with longitude and latitude columns."""
    return f"""2 * 6371008.8 * asin(least(1, sqrt(
        pow(sin(radians({left}.latitude - {right}.latitude) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
        * pow(sin(radians({left}.longitude - {right}.longitude) / 2), 2))))"""


def with_lambert_93(query: str) -> str:
    """Add Lambert-93 `x` and `y` columns to a query, using the national mapping agency's published constants."""
    cone = 0.7256077650532670
    scale = 11754255.426096
    pole_y = 12655612.049876
    e = 0.0818191910428158
    ellipsoid_factor = f"pow((1 - {e} * sin(radians(latitude))) / (1 + {e} * sin(radians(latitude))), {e / 2})"
    radius = f"{scale} * pow(tan({math.pi / 4} + radians(latitude) / 2) * {ellipsoid_factor}, -{cone})"
    in_bounds = "longitude BETWEEN -10 AND 11 AND latitude BETWEEN 41 AND 52"
    return f"""
        SELECT *,
               CASE WHEN {in_bounds} THEN 700000 + {radius} * sin({cone} * radians(longitude - 3)) END AS x,
               CASE WHEN {in_bounds} THEN {pole_y} - {radius} * cos({cone} * radians(longitude - 3)) END AS y
        FROM ({query})"""


def connected_components_sql(edges_query: str) -> str:
    """Return SQL for the connected components of a bipartite graph of (member, connector) edges.

    Each row holds a member, the smallest member of its component, and the component's member and connector counts.
    """
    return f"""
        WITH RECURSIVE
        links AS (
            SELECT DISTINCT * FROM ({edges_query}) l(member, connector) WHERE member IS NOT NULL AND connector IS NOT NULL),
        steps AS (SELECT DISTINCT a.member AS here, b.member AS there FROM links a JOIN links b USING (connector)),
        reached(member, other) AS (
            SELECT here, there FROM steps
            UNION
            SELECT member, there FROM reached JOIN steps ON other = here),
        leasts AS (SELECT member, min(other) AS least_member FROM reached GROUP BY member),
        sizes AS (
            SELECT least_member, count(DISTINCT member) AS members, count(DISTINCT connector) AS connectors
            FROM leasts JOIN links USING (member) GROUP BY least_member)
        SELECT member, least_member, members, connectors FROM leasts JOIN sizes USING (least_member)"""
