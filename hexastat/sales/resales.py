"""Track property sale history by parcel."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hexastat.functions.expressions import aliased_exprs
from hexastat.kernels.forests import find_component_roots
from hexastat.operators.graphs import find_linked_groups
from hexastat.operators.ranking import top_k_per_group
from hexastat.operators.skew import with_previous
from hexastat.sales.consolidation import build_home_sales


def find_resales(dvf: DataFrame) -> DataFrame:
    """Pair consecutive single-parcel house sales on each parcel, ignoring those without a date or positive price."""
    sales = build_home_sales(
        dvf, "date_vente", "first_house_parcel", "last_house_parcel"
    )
    sales = sales.filter(
        "valeur_fonciere > 0 AND date_vente IS NOT NULL AND first_house_parcel = last_house_parcel"
    )
    deduplicated = top_k_per_group(sales, ["id_mutation"], "millesime").selectExpr(
        "id_mutation",
        "first_house_parcel AS id_parcelle",
        "code_commune",
        "date_vente",
        "valeur_fonciere",
    )
    paired = with_previous(
        deduplicated, "id_parcelle", ["date_vente", "id_mutation"], ["valeur_fonciere"]
    )
    return paired.filter("previous IS NOT NULL").selectExpr(
        *deduplicated.columns,
        "previous.id_mutation AS id_precedent",
        "previous.date_vente AS date_precedente",
        "previous.valeur_fonciere AS valeur_precedente",
        "datediff(date_vente, previous.date_vente) AS nb_jours",
        "valeur_fonciere / previous.valeur_fonciere - 1 AS evolution",
    )


def fit_price_index(resales: DataFrame, commune_table: DataFrame) -> DataFrame:
    """Fit a yearly price index per region (first year = 100) to the output of `find_resales` by least squares.

    This is the repeat-sales regression of Bailey, Muth and Nourse (1963). It only needs the resale count and the
    sum of log price changes per (purchase year, sale year), so each region is fitted from a few dozen rows.
    """

    def fit_region(stats: pa.Table) -> pa.Table:
        years, year_idx = np.unique(
            [stats["bought"].to_numpy(), stats["sold"].to_numpy()], return_inverse=True
        )
        purchase_idx, sale_idx = year_idx.reshape(2, -1)
        pair_counts = stats["pairs"].to_numpy()
        log_changes = stats["change"].to_numpy()
        design = np.eye(len(years))[sale_idx] - np.eye(len(years))[purchase_idx]
        connected_idx = np.flatnonzero(
            find_component_roots(purchase_idx, sale_idx, len(years)) == 0
        )
        regressors = design[:, connected_idx[1:]]
        log_levels = np.linalg.solve(
            regressors.T @ (regressors * pair_counts[:, None]),
            regressors.T @ log_changes,
        )
        return pa.table(
            {
                "code_region": pa.repeat(stats["code_region"][0], len(connected_idx)),
                "annee": years[connected_idx],
                "indice": 100 * np.exp(np.append(0, log_levels)),
                "nb_paires": (pair_counts @ (design != 0))[connected_idx],
            }
        )

    return (
        resales.join(
            commune_table.select("code_commune", "code_region"), "code_commune"
        )
        .filter("code_region IS NOT NULL AND year(date_precedente) != year(date_vente)")
        .groupBy(
            "code_region",
            *aliased_exprs(bought="year(date_precedente)", sold="year(date_vente)"),
        )
        .agg(
            *aliased_exprs(
                pairs="count(*)", change="sum(ln(valeur_fonciere / valeur_precedente))"
            )
        )
        .groupBy("code_region")
        .applyInArrow(
            fit_region, "code_region string, annee int, indice double, nb_paires bigint"
        )
    )


def group_linked_transfers(dvf: DataFrame) -> DataFrame:
    """Assign each transfer to a connected component of transfers linked by shared parcels."""
    groups = find_linked_groups(dvf.select("id_mutation", "id_parcelle"))
    return groups.toDF("id_mutation", "id_groupe", "nb_mutations", "nb_parcelles")
