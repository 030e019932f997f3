"""Census jobs. Each takes a SparkSession and the raw data directory, and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from hexastat.census import analyses, dwellings, tables
from hexastat.census.codebook import IGNORED, THEMES, Codebook, entries
from hexastat.census.dwellings import COMMUNE, TRACT
from hexastat.geography.areas import mapped_departments, build_area_memberships
from hexastat.geography.communes import (
    communes,
    get_current_entities,
    mapped_communes,
    resolve_successors,
    with_outlines,
)
from hexastat.geography.tracts import mapped_tracts
from hexastat.sources.raw import RawTables, open_raw_tables
from hexastat.storage.warehouse import INTERMEDIATE, publish


def _load_census_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[RawTables, Codebook]:
    raw = open_raw_tables(spark, data_dir)
    return raw, Codebook.read(raw["logement_valeurs"])


def codebook_by_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store the codebook, then return the published variables, codes and labels for each theme."""
    raw, _ = _load_census_inputs(spark, data_dir)
    codebook_entries = publish(
        entries(raw["logement_valeurs"]), "logement_modalites", INTERMEDIATE
    )
    return codebook_entries.filter(f"theme != '{IGNORED}'")


def mobilite_renomee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a temp view of labelled dwellings for each of the four themes and return the mobility view."""
    raw, codebook = _load_census_inputs(spark, data_dir)
    return dwellings.create_theme_views(raw["logement"], codebook)["mobilite"]


def census_long_form(
    spark: SparkSession, data_dir: str, theme: str = "mobilite"
) -> DataFrame:
    """Unpivot a theme's answers to one row per dwelling and variable."""
    raw, codebook = _load_census_inputs(spark, data_dir)
    return dwellings.unpivot_answers(raw["logement"], codebook.variables(theme))


def census_by_commune(
    spark: SparkSession, data_dir: str, theme: str = "habitat"
) -> DataFrame:
    """Publish `<theme>_communes`: weighted counts per commune, one column per label, plus geography columns."""
    raw, codebook = _load_census_inputs(spark, data_dir)
    counts = tables.count_dwellings_by_label(
        raw["logement"], codebook.variables(theme), [COMMUNE]
    )
    table = tables.build_commune_table(
        counts, mapped_communes(raw["cog"], raw["cog_poste"], raw["contours"])
    )
    return publish(table, f"{theme}_communes").select(
        *counts.columns, "nom_commune", "code_departement", "code_region"
    )


def census_by_tract(
    spark: SparkSession, data_dir: str, theme: str = "demographie"
) -> DataFrame:
    """Publish `<theme>_iris`: weighted counts per census tract, one column per label, plus geography columns."""
    raw, codebook = _load_census_inputs(spark, data_dir)
    counts = tables.count_dwellings_by_label(
        raw["logement"], codebook.variables(theme), [TRACT]
    )
    table = tables.build_tract_table(
        counts, mapped_tracts(raw["contours"], communes(raw["cog"]))
    )
    return publish(table, f"{theme}_iris").select(
        *counts.columns, "nom_iris", "code_commune_2024", "code_departement"
    )


def census_by_department(
    spark: SparkSession, data_dir: str, theme: str = "activite"
) -> DataFrame:
    """Publish `<theme>_departements`: commune counts summed per department, plus its boundary geometry."""
    raw, codebook = _load_census_inputs(spark, data_dir)
    counts = tables.count_dwellings_by_label(
        raw["logement"], codebook.variables(theme), [COMMUNE]
    )
    commune_table = tables.build_commune_table(counts, get_current_entities(raw["cog"]))
    departments = mapped_departments(
        with_outlines(communes(raw["cog"]), raw["contours"])
    )
    table = tables.build_department_table(
        commune_table, codebook.labels(theme), departments
    )
    return publish(table, f"{theme}_departements").drop("contour_departement")


def census_roll_up(
    spark: SparkSession, data_dir: str, theme: str = "mobilite"
) -> DataFrame:
    """Sum a theme's counts per arrondissement, region, inter-municipal body (EPCI) and planning area (SCoT)."""
    raw, codebook = _load_census_inputs(spark, data_dir)
    counts = tables.count_dwellings_by_label(
        raw["logement"], codebook.variables(theme), [COMMUNE]
    )
    return tables.build_area_table(
        counts,
        codebook.labels(theme),
        build_area_memberships(raw["cog"], raw["communes_to_scot"]),
    )


def census_weighted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dwellings per commune, variable and label using unrounded weights."""
    raw, codebook = _load_census_inputs(spark, data_dir)
    return analyses.compute_exact_label_counts(raw["logement"], codebook.variables())


def census_dominant_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each commune's most common answer to every census question."""
    raw, codebook = _load_census_inputs(spark, data_dir)
    return analyses.get_dominant_labels(raw["logement"], codebook.variables(*THEMES))


def census_two_way_crosstab(
    spark: SparkSession, data_dir: str, row_var: str = "STOCD", col_var: str = "INPER"
) -> DataFrame:
    """Cross-tabulate two census variables per department. Defaults to tenure by household size."""
    raw, codebook = _load_census_inputs(spark, data_dir)
    variables = codebook.variable(row_var), codebook.variable(col_var)
    return analyses.build_two_way_crosstab(
        raw["logement"], *variables, get_current_entities(raw["cog"])
    )


def census_on_current_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap dwelling counts from merged communes to their current communes so that totals stay complete."""
    raw = open_raw_tables(spark, data_dir)
    return analyses.count_dwellings_by_current_commune(
        raw["logement"],
        get_current_entities(raw["cog"]),
        resolve_successors(raw["cog"]),
    )
