"""Poverty rate estimates for communes too small to have a published rate."""

from pyspark.sql import DataFrame

from hexastat.estimates.typology import SHARE_LABELS
from hexastat.functions.expressions import double_literal
from hexastat.operators.regression import (
    log_ratio,
    compute_moments,
    prediction_sql,
    fit_ridge,
)
from hexastat.storage.scratch import materialize

FOLDS = 10

_FEATURES = (
    log_ratio("mediane_niveau_vie_euro", 22_000),
    log_ratio("try_divide(nombre_personnes, nombre_menages_fiscaux)", 2.2),
    *(f"coalesce({share}, 0)" for share in SHARE_LABELS),
    "int(taux_social IS NULL)",
)
_TARGET = "log1p(least(greatest(taux_publie, 0), 100))"


def estimate_poverty_rates(income: DataFrame, shares: DataFrame) -> DataFrame:
    """Return the published, estimated and final rate for each commune in `income`, preferring the published rate.

    The log of the rate is regressed on median income, household size and the output of `compute_housing_shares`.
    Predictions are out-of-fold: each fold is scored by a model trained on the others. This prevents target
    leakage, so published and estimated rates can be compared fairly.
    """
    joined = income.join(
        shares.toDF("code_commune", *SHARE_LABELS), "code_commune", "left"
    )
    feature_cols = [f"feature_{index}" for index in range(len(_FEATURES))]
    communes = materialize(
        joined.selectExpr(
            "code_commune",
            "double(taux_pauvrete_ensemble_pourcentage) AS taux_publie",
            f"pmod(hash(code_commune), {FOLDS}) AS fold",
            *(f"{sql} AS {name}" for sql, name in zip(_FEATURES, feature_cols)),
        )
    )
    fold_moments = compute_moments(
        communes.filter("taux_publie IS NOT NULL"), feature_cols, _TARGET, "fold", FOLDS
    )

    def build_out_of_fold_sql(fold: int) -> str:
        training_moments = sum(
            matrix for index, matrix in enumerate(fold_moments) if index != fold
        )
        if training_moments[0, 0]:
            return prediction_sql(fit_ridge(training_moments), feature_cols)
        # All published rates are in this fold, so fall back to the leave-one-out mean.
        count, total = map(double_literal, fold_moments[fold][0, [0, -1]])
        return f"if(taux_publie IS NULL, try_divide({total}, {count}), try_divide({total} - {_TARGET}, {count} - 1))"

    rate_sql = (
        f"expm1(array({', '.join(map(build_out_of_fold_sql, range(FOLDS)))})[fold])"
    )
    return (
        communes.selectExpr("code_commune", "taux_publie", f"{rate_sql} AS rate")
        .selectExpr(
            "* EXCEPT (rate)",
            "CASE WHEN rate < 0 THEN 0 WHEN rate > 100 THEN 100 ELSE rate END AS taux_estime",
        )
        .selectExpr(
            "*",
            "coalesce(taux_publie, taux_estime) AS taux_retenu",
            "taux_publie IS NULL AS est_estime",
        )
    )
