"""Build and store the models of a target."""

import logging
from collections.abc import Iterable
from concurrent.futures import Future
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from hexastat.census.codebook import Codebook
from hexastat.concurrency import SparkThreadPool, map_concurrently
from hexastat.plans.catalog import VIEWS, define_views, build_view
from hexastat.plans.models import (
    RAW_COLUMNS,
    Model,
    get_all_models,
    resolve_dependencies,
)
from hexastat.plans.targets import PRODUCTION, get_target_sources, get_target_warehouse
from hexastat.sources.raw import RawTables
from hexastat.storage.files import Location
from hexastat.storage.warehouse import Warehouse

_log = logging.getLogger(__name__)


def build(
    raw: RawTables,
    output: Warehouse,
    target: str = PRODUCTION,
    only: Iterable[str] | None = None,
    resume: bool = True,
) -> dict[str, DataFrame]:
    """Build models under `<output>/<target>` and return the stored tables.

    Builds all models by default, or those in `only` and their dependencies. Raw table columns are validated
    first. Each model is then built from its materialized inputs as soon as they are ready. If the previous build
    was interrupted, its completed tables are reused unless `resume` is false. Views over the raw tables used by
    the build are registered in this session, and their definitions are persisted for later sessions.
    """
    raw, warehouse = get_target_sources(target, raw), get_target_warehouse(
        target, output
    )
    get_codebook = cache(lambda: Codebook.read(raw["logement_valeurs"]))
    models = (
        get_all_models(get_codebook)
        if only is None
        else resolve_dependencies(get_all_models(get_codebook), only)
    )
    raw_names = {
        name for model in models for name in model.inputs if name in RAW_COLUMNS
    }

    check_columns(
        warehouse.spark,
        raw,
        raw_names | {"logement_valeurs"} if "logement" in raw_names else raw_names,
    )
    view_names = [name for name, source in VIEWS.items() if source in raw_names]
    for name in view_names:
        build_view(name, raw, get_codebook).createOrReplaceTempView(name)
    define_views(output, view_names, target, raw.data_dir)

    run_id = _start_or_resume_run(warehouse, resume)
    futures: dict[str, Future[DataFrame]] = {}

    def materialize_model(model: Model) -> DataFrame:
        table = warehouse.table(model.name, model.schema)
        if table.notes().get("build") == run_id:
            _log.info("Kept %s from the stopped %s", model.name, run_id)
        else:
            inputs = [
                raw[name] if name in raw_names else futures[name].result()
                for name in model.inputs
            ]
            table.write(
                model.rows(*inputs),
                model.partition_by,
                {**model.notes(raw, warehouse), "build": run_id},
            )
        return table.read()

    with SparkThreadPool(warehouse.spark, len(models)) as pool:
        for model in models:
            futures[model.name] = pool.submit(materialize_model, model)
    tables = {name: future.result() for name, future in futures.items()}
    Location(warehouse.spark, f"{warehouse.root}/_builds/{run_id}.finished").create("")
    return tables


def check_columns(spark: SparkSession, raw: RawTables, names: Iterable[str]) -> None:
    """Fail fast with a `ValueError` if a raw table is missing a column required by its models."""

    def find_missing(name: str) -> list[str]:
        return [
            f"{name}.{column}"
            for column in RAW_COLUMNS[name]
            if column not in raw[name].columns
        ]

    missing = sorted(
        column
        for columns in map_concurrently(spark, find_missing, names)
        for column in columns
    )
    if missing:
        raise ValueError(f"The raw tables lack columns: {missing}")


def _start_or_resume_run(warehouse: Warehouse, resume: bool) -> str:
    """Return the run ID of the interrupted build to resume, or start a new run and return its ID."""
    markers = Location(warehouse.spark, f"{warehouse.root}/_builds").names()
    started_runs = [
        marker.removesuffix(".started")
        for marker in markers
        if marker.endswith(".started")
    ]
    if resume and started_runs and f"{started_runs[-1]}.finished" not in markers:
        return started_runs[-1]
    run_id = f"build-{len(started_runs) + 1:06}"
    Location(warehouse.spark, f"{warehouse.root}/_builds/{run_id}.started").create("")
    return run_id
