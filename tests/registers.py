"""Test data builders for property registers and geographic code lists. All transactions and places are synthetic."""

from datetime import date

from tests.support import create_df

_DEFAULT_LINE = {
    "id_mutation": "a",
    "date_mutation": "2021-03-01",
    "nature_mutation": "Vente",
    "valeur_fonciere": "100000",
    "type_local": "Maison",
    "surface_reelle_bati": "50",
    "nombre_pieces_principales": "2",
    "code_postal": "1400",
    "code_commune": "01004",
    "code_departement": "01",
    "id_parcelle": "P1",
    "adresse_code_voie": "0010",
    "longitude": "3.0",
    "latitude": "46.5",
}


def line(id_mutation, type_local="Maison", surface="50", rooms="2", **overrides):
    """Build a property register row, defaulting to a standard house sale in 2021."""
    fields = {"id_mutation": id_mutation, "type_local": type_local}
    fields |= {"surface_reelle_bati": surface, "nombre_pieces_principales": rooms}
    return {
        **_DEFAULT_LINE,
        "millesime": 2021,
        "date_livraison": date(2021, 10, 1),
        **fields,
        **overrides,
    }


def register(spark, rows):
    """Create a raw property register DataFrame from the given rows."""
    return create_df(
        spark,
        ", ".join(
            [
                *(f"{name} string" for name in _DEFAULT_LINE),
                "millesime int",
                "date_livraison date",
            ]
        ),
        rows,
    )


def make_cog_row(code, type_entite="commune-actuelle", **overrides):
    """Build a row of the official geographic code (COG)."""
    return {
        "code": code,
        "type_entite": type_entite,
        "nom": f"name of {code}",
        **overrides,
    }


def create_cog_df(spark, rows):
    """Create a raw COG DataFrame from the given rows."""
    string_columns = "code type_entite nom code_zone code_arrondissement code_departement code_region chef_lieu population"
    return create_df(
        spark,
        ", ".join(
            [
                *(f"{name} string" for name in string_columns.split()),
                "codes_postaux array<string>",
            ]
        ),
        rows,
    )
