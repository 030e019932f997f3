"""Store intermediate results in the cluster's shared directory so they survive executor loss."""

import tempfile
import threading
import uuid
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession

from hexastat.functions.expressions import aliased_exprs
from hexastat.storage.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's shared scratch directory, which is deleted on exit."""
    with _lock:
        sc = spark.sparkContext
        if sc not in _application_folders:
            _application_folders[sc] = (
                Location(spark, get_shared_folder(spark))
                .temporary_child("hexastat")
                .path
            )
        return f"{_application_folders[sc]}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage.

    Writing to Parquet preserves column pruning and gives downstream joins accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_measure(
    df: DataFrame, agg_expr: str = "count(*)"
) -> tuple[DataFrame, Any]:
    """Materialize `df` and return it with the value of `agg_expr`, computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *aliased_exprs(measure=agg_expr))
    )
    return materialized_df, observation.get["measure"]
