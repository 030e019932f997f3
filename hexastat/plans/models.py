"""Model definitions: the inputs and transformation function of each stored table."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hexastat.census import tables as census
from hexastat.census.codebook import THEMES, Codebook
from hexastat.census.dwellings import COMMUNE, TRACT
from hexastat.geography.areas import mapped_departments, mapped_planning_areas
from hexastat.geography.communes import PARENT_CODES, mapped_communes
from hexastat.geography.postal import central_communes, postal_codes
from hexastat.geography.tracts import mapped_tracts
from hexastat.income.indicators import COMMUNE_INDICATORS, commune_income
from hexastat.places.hazards import sites
from hexastat.places.tourism import places_table
from hexastat.sales.consolidation import NUMERIC_COLUMNS, SALE_KEY, sales_table
from hexastat.sales.incremental import get_build_metadata
from hexastat.sales.neighbourhood import with_neighbour_price
from hexastat.sources.raw import RawTables
from hexastat.storage.table import TableMetadata
from hexastat.storage.warehouse import INTERMEDIATE, PUBLISHED, Warehouse
from hexastat.workforce.health import headcount_table
from hexastat.workforce.hiring import needs_table

CENSUS_LEVELS = ("communes", "iris", "departements")

# Columns the models require from each raw table. The census also requires the variables listed in the codebook.
RAW_COLUMNS = {
    "dvf": (
        *SALE_KEY,
        "date_mutation",
        "nature_mutation",
        "type_local",
        "code_postal",
        "code_commune",
        *NUMERIC_COLUMNS,
    ),
    "logement": ("commune", "arm", "iris", "ipondl", "catl"),
    "logement_valeurs": (
        "cod_var",
        "cod_mod",
        "theme",
        "libelle_a_afficher_apres_aggregation",
    ),
    "cog": (
        "code",
        "type_entite",
        "nom",
        "code_zone",
        *PARENT_CODES,
        "codes_postaux",
        "population",
    ),
    "cog_poste": ("code_commune_insee", "code_postal", "geopoint"),
    "contours": (
        "code",
        "couche",
        "insee_com",
        "nom",
        "iris",
        "typ_iris",
        "srid",
        "geom",
    ),
    "communes_to_scot": ("insee_commune", "id_scot", "scot", "siren_epci"),
    "filosofi": ("codgeo", "niveau", *COMMUNE_INDICATORS),
    "professionels_sante": ("annee", "profession_sante", "departement", "effectif"),
    "bmo": ("dept", "lbl_fam_met", "met", "xmet", "smet"),
    "seveso": (
        "site_identifier",
        "longitude",
        "latitude",
        "site_name",
        "localid",
        "streetname",
        "postalcode",
        "city",
        "site_status",
        "activity",
        "id_lex_aiot_seveso",
        "site_type",
    ),
    "datatourisme_place": (
        "nom_du_poi",
        "categories_de_poi",
        "latitude",
        "longitude",
        "adresse_postale",
        "code_postal_et_commune",
        "createur_de_la_donnee",
        "sit_diffuseur",
        "date_de_mise_a_jour",
        "contacts_du_poi",
        "classements_du_poi",
        "description",
    ),
}


@dataclass(frozen=True)
class Model:
    """Definition of a stored table, built by calling `rows` with the raw or stored tables named in `inputs`.

    `notes` returns the table metadata needed for later incremental updates.
    """

    name: str
    inputs: Sequence[str]
    rows: Callable[..., DataFrame]
    schema: str = PUBLISHED
    partition_by: str | None = None
    notes: Callable[[RawTables, Warehouse], TableMetadata] = lambda raw, warehouse: {}


def get_all_models(get_codebook: Callable[[], Codebook]) -> list[Model]:
    """Return all models in dependency order. The codebook is loaded only when a census table is built."""
    return [
        Model("infos_communes", ["cog", "cog_poste", "contours"], mapped_communes),
        Model("infos_departements", ["infos_communes"], mapped_departments),
        Model("infos_iris", ["contours", "infos_communes"], mapped_tracts),
        Model("infos_postes", ["cog_poste", "cog"], postal_codes),
        Model(
            "commune_centroid_poste",
            ["cog_poste", "infos_communes", "cog"],
            central_communes,
        ),
        Model(
            "infos_scot", ["communes_to_scot", "infos_communes"], mapped_planning_areas
        ),
        Model(
            "ventes_immobilieres",
            ["dvf", "infos_communes"],
            sales_table,
            INTERMEDIATE,
            partition_by="millesime",
            notes=lambda raw, _: get_build_metadata(raw["dvf"]),
        ),
        Model(
            "ventes_immobilieres_enrichies",
            ["ventes_immobilieres"],
            with_neighbour_price,
            partition_by="millesime",
            notes=lambda _, warehouse: warehouse.table(
                "ventes_immobilieres", INTERMEDIATE
            ).notes(),
        ),
        Model("revenu_commune", ["filosofi", "infos_communes"], commune_income),
        Model(
            "professionels_sante_departement",
            ["professionels_sante", "infos_departements"],
            headcount_table,
        ),
        Model(
            "besoin_main_oeuvre_departement", ["bmo", "infos_departements"], needs_table
        ),
        Model("sites_seveso", ["seveso"], sites),
        Model("tourism_places", ["datatourisme_place"], places_table),
        # Scan the census only once: all twelve census tables are aggregated from these counts.
        Model(
            "logement_comptes",
            ["logement"],
            lambda df: census.count_dwellings_by_label(
                df, get_codebook().variables(*THEMES), [COMMUNE, TRACT]
            ),
            INTERMEDIATE,
        ),
        *(
            model
            for theme in THEMES
            for model in _get_census_models(theme, get_codebook)
        ),
    ]


def _get_census_models(theme: str, get_codebook: Callable[[], Codebook]) -> list[Model]:
    def aggregate_by_commune(df: DataFrame, communes: DataFrame) -> DataFrame:
        return census.build_commune_table(
            census.sum_counts_by_area(df, COMMUNE, get_codebook().labels(theme)),
            communes,
        )

    def aggregate_by_tract(df: DataFrame, tracts: DataFrame) -> DataFrame:
        return census.build_tract_table(
            census.sum_counts_by_area(df, TRACT, get_codebook().labels(theme)), tracts
        )

    def aggregate_by_department(
        commune_counts: DataFrame, departments: DataFrame
    ) -> DataFrame:
        return census.build_department_table(
            commune_counts, get_codebook().labels(theme), departments
        )

    return [
        Model(
            f"{theme}_communes",
            ["logement_comptes", "infos_communes"],
            aggregate_by_commune,
        ),
        Model(f"{theme}_iris", ["logement_comptes", "infos_iris"], aggregate_by_tract),
        Model(
            f"{theme}_departements",
            [f"{theme}_communes", "infos_departements"],
            aggregate_by_department,
        ),
    ]


def resolve_dependencies(models: Sequence[Model], names: Iterable[str]) -> list[Model]:
    """Return the named models and their transitive dependencies, in build order."""
    required_names = set(names)
    if unknown := required_names - {model.name for model in models}:
        raise ValueError(f"No such models: {sorted(unknown)}")
    for model in reversed(models):
        if model.name in required_names:
            required_names.update(model.inputs)
    return [model for model in models if model.name in required_names]
