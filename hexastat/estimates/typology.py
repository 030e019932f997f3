"""K-means clustering of communes by housing profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexastat.census.dwellings import COMMUNE
from hexastat.census.tables import TOTAL
from hexastat.functions.expressions import aliased_exprs
from hexastat.storage.scratch import materialize_and_measure

# Maps each housing stock share column to the census label used as its numerator.
SHARE_LABELS = {
    "taux_secondaires": "usage_secondaire",
    "taux_vacance": "usage_vacant",
    "taux_appartements": "forme_appartement",
    "taux_proprietaires": "statut_proprietaire",
    "taux_social": "social_oui",
}


def compute_housing_shares(commune_counts: DataFrame) -> DataFrame:
    """Compute the five housing shares for each commune that has dwellings."""
    share_exprs = (
        f"coalesce({label}, 0) / {TOTAL} AS {share}"
        for share, label in SHARE_LABELS.items()
    )
    return commune_counts.filter(f"{TOTAL} > 0").selectExpr(COMMUNE, *share_exprs)


def assign_clusters(
    shares: DataFrame, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster communes by housing shares and add the cluster ID as `classe`, where 1 is the largest cluster."""
    features_sql = f"array({', '.join(SHARE_LABELS)})"
    shares, num_distinct = materialize_and_measure(
        shares, f"approx_count_distinct({features_sql})"
    )
    if num_distinct < 2:
        return shares.selectExpr("*", "1 AS classe")
    points = shares.withColumn("features", array_to_vector(F.expr(features_sql)))
    clustered = (
        KMeans(k=min(num_clusters, num_distinct), seed=seed, maxIter=50, tol=0.003)
        .fit(points)
        .transform(points)
    )
    sizes = (
        clustered.groupBy("prediction")
        .agg(*aliased_exprs(size="count(*)", least=f"min({COMMUNE})"))
        .take(num_clusters)
    )
    ranked_ids = ", ".join(
        str(row.prediction)
        for row in sorted(sizes, key=lambda row: (-row.size, row.least))
    )
    return clustered.selectExpr(
        *shares.columns,
        f"int(array_position(array({ranked_ids}), prediction)) AS classe",
    )
