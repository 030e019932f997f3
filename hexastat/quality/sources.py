"""Checks that validate the models' assumptions about the raw tables."""

from pyspark.sql import DataFrame

from hexastat.census.codebook import Codebook, entries, pad_code
from hexastat.census.dwellings import (
    COMMUNE,
    WEIGHT,
    prepare_dwellings,
    with_area_and_weight,
    validate_answer_columns,
)
from hexastat.functions.codes import padded
from hexastat.functions.expressions import aliased_exprs
from hexastat.functions.parsing import number
from hexastat.geography.communes import CURRENT_TYPES, FORMER_TYPES
from hexastat.operators.crosstab import weighted_counts
from hexastat.operators.joins import union_by_name
from hexastat.quality.checks import (
    find_conflicting_values,
    find_duplicate_keys,
    find_total_mismatches,
)
from hexastat.sales.consolidation import SALE_KEY
from hexastat.sources.raw import RawTables
from hexastat.workforce.health import ALL_DEPARTMENTS

UNIQUE_CODE_TYPES = ("region", "departement", "arrondissement", "commune-actuelle")


def find_duplicate_codes(cog: DataFrame) -> DataFrame:
    """Return codes that appear more than once in the same official list."""
    return find_duplicate_keys(
        cog.filter(f"type_entite IN {UNIQUE_CODE_TYPES}"), ["type_entite", "code"]
    )


def find_transfer_price_conflicts(dvf: DataFrame) -> DataFrame:
    """Return property transfers whose rows have conflicting prices."""
    return find_conflicting_values(
        dvf, SALE_KEY, "valeur_fonciere", "distinct_fonciere_count"
    )


def find_commune_centre_conflicts(cog_poste: DataFrame) -> DataFrame:
    """Return communes with more than one centre point in the postal file."""
    return find_conflicting_values(
        cog_poste, ["code_commune_insee"], "geopoint", "geopoint_count"
    )


def find_health_total_mismatches(professionels_sante: DataFrame) -> DataFrame:
    """Return regional headcounts that differ from the sum of their department headcounts."""
    keys = ["annee", "profession_sante", "libelle_region"]
    headcounts = professionels_sante.filter("libelle_region IS NOT NULL").withColumn(
        "effectif", number("effectif", "decimal(28, 15)")
    )
    return find_total_mismatches(
        headcounts, keys, "effectif", f"libelle_departement = '{ALL_DEPARTMENTS}'"
    ).selectExpr(
        *keys,
        "double(details) AS effectif_total_calcule",
        "double(total) AS tout_departement_effectif",
    )


def find_orphan_commune_codes(raw: RawTables) -> DataFrame:
    """Count rows per source for commune codes missing from the current geography, flagging former communes."""
    codes = {
        "dvf": raw["dvf"].select("code_commune"),
        "logement": with_area_and_weight(raw["logement"]).select(COMMUNE),
        "filosofi": raw["filosofi"].filter("niveau = 'commune'").select("codgeo"),
        "communes_to_scot": raw["communes_to_scot"].select(padded("insee_commune")),
        "cog_poste": raw["cog_poste"].select(padded("code_commune_insee")),
    }
    official_codes = raw["cog"].groupBy(*aliased_exprs(code_commune="code"))
    official_codes = official_codes.agg(
        *aliased_exprs(
            current=f"bool_or(type_entite IN {CURRENT_TYPES})",
            former=f"bool_or(type_entite IN {FORMER_TYPES})",
        )
    )
    return (
        union_by_name(
            df.toDF("code_commune").selectExpr(f"'{name}' AS nom_table", "code_commune")
            for name, df in codes.items()
        )
        .groupBy("nom_table", "code_commune")
        .agg(*aliased_exprs(nb_lignes="count(*)"))
        .join(official_codes, "code_commune", "left")
        .filter("current IS NOT TRUE")
        .selectExpr(
            "nom_table",
            "code_commune",
            "nb_lignes",
            "former IS TRUE AS ancienne_commune",
        )
    )


def find_unknown_answers(logement: DataFrame, logement_valeurs: DataFrame) -> DataFrame:
    """Return census answers missing from the codebook, including nulls, with their dwelling count and total weight."""
    answer_columns = [name.lower() for name in Codebook.read(logement_valeurs).names]
    validate_answer_columns(logement, answer_columns)
    dwellings = prepare_dwellings(logement).selectExpr("*", "1L AS nb_lignes")
    return (
        weighted_counts(
            dwellings, [], dict.fromkeys(answer_columns), ["nb_lignes", WEIGHT]
        )
        .selectExpr(
            "upper(variable) AS cod_var",
            "label AS valeur",
            "nb_lignes",
            f"{WEIGHT} AS poids",
        )
        .withColumn("code", pad_code("valeur"))
        .join(entries(logement_valeurs), ["cod_var", "code"], "left_anti")
        .drop("code")
    )
