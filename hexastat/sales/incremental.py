"""Incrementally update the sales table and the published table derived from it.

The sales table's metadata records the number of DVF lines processed per vintage and delivery, plus a revision ID
per vintage. The published table's metadata records the revisions it was built from. Pending work is derived from
the tables themselves, so every step can be interrupted and safely rerun.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexastat.sales.consolidation import (
    SALE_KEY,
    classify_transfers,
    build_home_sales,
    enrich_sales_with_location,
    summarize_transfers,
)
from hexastat.sales.neighbourhood import with_neighbour_price
from hexastat.session import UNSORTED_WRITE_SETTINGS, defaults
from hexastat.storage.scratch import materialize
from hexastat.storage.table import TableMetadata, Table

# Line counts keyed by vintage, then delivery date, both as strings. Undated lines use the empty string as their key.
DeliveryCounts = dict[str, dict[str, int]]

# Sanity limit on (vintage, delivery date) pairs. Deliveries arrive twice a year, so exceeding it indicates bad data.
MAX_DELIVERIES = 10_000

_LAST_DELIVERY = "derniere_livraison"


def count_lines_by_delivery(dvf: DataFrame) -> DeliveryCounts:
    """Count DVF lines by vintage and delivery date."""
    counts_df = (
        _ensure_delivery_date(dvf)
        .filter("millesime IS NOT NULL")
        .groupBy("millesime", "date_livraison")
        .count()
    )
    rows = counts_df.take(MAX_DELIVERIES + 1)
    if len(rows) > MAX_DELIVERIES:
        raise ValueError(
            f"The register has more than {MAX_DELIVERIES} deliveries of vintages"
        )
    line_counts = defaultdict(dict)
    for vintage, delivery_date, count in rows:
        line_counts[str(vintage)][str(delivery_date or "")] = count
    return dict(line_counts)


def get_build_metadata(dvf: DataFrame) -> TableMetadata:
    """Return the metadata that a full build from `dvf` must record to support later incremental merges."""
    return _merge_metadata({}, count_lines_by_delivery(dvf))


def rebuild_from_deliveries(
    table: Table, dvf: DataFrame, communes_df: DataFrame
) -> list[date | None]:
    """Overwrite the sales table from all lines, recording each sale's latest delivery. Return the delivery dates."""
    metadata = get_build_metadata(dvf)
    table.write(
        enrich_sales_with_location(
            build_home_sales(_ensure_delivery_date(dvf), _LAST_DELIVERY), communes_df
        ),
        "millesime",
        metadata,
    )
    return _get_delivery_dates(metadata["lines"])


def refresh_vintages(
    table: Table, dvf: DataFrame, communes_df: DataFrame, vintages: Iterable[int]
) -> Table:
    """Rebuild the partitions for the given vintages from all their lines, leaving other partitions untouched."""
    years = sorted(set(vintages))
    lines = _ensure_delivery_date(dvf).filter(dvf["millesime"].isin(years))
    metadata = _merge_metadata(
        table.notes(),
        {str(year): {} for year in years} | count_lines_by_delivery(lines),
    )
    rebuilt_sales = enrich_sales_with_location(
        build_home_sales(lines, *_get_extra_columns(table)), communes_df
    )
    if not table.exists():
        return table.write(rebuilt_sales, "millesime", metadata)
    return table.replace_partitions(
        rebuilt_sales, _to_year_start_dates(years), metadata
    )


def apply_delivery(
    table: Table, dvf: DataFrame, communes_df: DataFrame, delivery_date: date
) -> None:
    """Upsert or delete the sales affected by one delivery. No-op if the delivery has already been applied."""
    delivery_lines = dvf.filter(dvf["date_livraison"] == delivery_date)
    if "lines" in table.notes():
        _merge_affected_transfers(
            table,
            dvf,
            communes_df,
            _get_pending_counts(
                count_lines_by_delivery(delivery_lines), table.notes()["lines"]
            ),
        )
    else:
        rebuild_from_deliveries(table, delivery_lines, communes_df)


def merge_pending_deliveries(
    table: Table, dvf: DataFrame, communes_df: DataFrame, at_once: bool = False
) -> list[date | None]:
    """Merge deliveries with unprocessed lines into the sales table and return their dates.

    Deliveries are applied oldest first, or in a single batch if `at_once` is set. A vintage is rebuilt if any of
    its line counts has decreased since the last run.
    """
    if "lines" not in table.notes():
        return rebuild_from_deliveries(table, dvf, communes_df)
    source_counts = count_lines_by_delivery(dvf)
    if vintages_with_deletes := _get_pending_counts(
        table.notes()["lines"], source_counts
    ):
        refresh_vintages(table, dvf, communes_df, map(int, vintages_with_deletes))
    pending_counts = _get_pending_counts(source_counts, table.notes()["lines"])
    for batch_counts in (
        [pending_counts]
        if at_once
        else [
            _filter_counts_by_delivery(pending_counts, delivery_date)
            for delivery_date in _get_delivery_dates(pending_counts)
        ]
    ):
        _merge_affected_transfers(table, dvf, communes_df, batch_counts)
    return _get_delivery_dates(pending_counts)


def summarize_affected_transfers(
    dvf: DataFrame,
    cumulative_counts: DeliveryCounts,
    batch_counts: DeliveryCounts,
    *extra_columns: str,
) -> DataFrame:
    """Summarize the transfers affected by the deliveries in `batch_counts`.

    Each summary covers all deliveries in `cumulative_counts`. Only the relevant vintages are read, and only the
    lines of affected transfers are aggregated.
    """
    affected_keys = materialize(
        _filter_delivery_lines(dvf, batch_counts).select(*SALE_KEY).distinct()
    )
    return summarize_transfers(
        _filter_delivery_lines(dvf, cumulative_counts).join(
            affected_keys, list(SALE_KEY), "left_semi"
        ),
        *extra_columns,
    )


def republish(source_table: Table, published_table: Table) -> list[int]:
    """Recompute neighbour prices for the vintages that changed since the last publish, and return those vintages.

    A new sale can change the neighbours of other sales, but only within its own vintage.
    """
    metadata = {
        name: source_table.notes().get(name, {}) for name in ("lines", "revisions")
    }
    source_revisions = metadata["revisions"]
    published_revisions = published_table.notes().get("revisions", {})
    stale_vintages = sorted(
        int(vintage)
        for vintage in source_revisions | published_revisions
        if source_revisions.get(vintage) != published_revisions.get(vintage)
    )

    def add_neighbour_prices(sales: DataFrame) -> DataFrame:
        # The neighbour search scans its input several times; materialize it to avoid reapplying pending upserts.
        return with_neighbour_price(
            materialize(sales) if source_table.version().upserts else sales
        )

    with defaults(source_table.spark, UNSORTED_WRITE_SETTINGS):
        if not published_revisions:
            published_table.write(
                add_neighbour_prices(source_table.read()), "millesime", metadata
            )
        elif stale_vintages:
            changed_sales = source_table.read().filter(
                F.col("millesime").isin(_to_year_start_dates(stale_vintages))
            )
            published_table.replace_partitions(
                add_neighbour_prices(changed_sales),
                _to_year_start_dates(stale_vintages),
                metadata,
            )
    return stale_vintages


def with_freshness(table: Table) -> DataFrame:
    """Read the sales table and add `a_jour_au`, the latest delivery date applied to each sale's vintage."""
    map_entries = (
        f"{vintage}, '{max(counts, default='')}'"
        for vintage, counts in table.notes()["lines"].items()
    )
    latest_by_vintage = f"cast(map({', '.join(map_entries)}) AS map<int, string>)"
    return table.read().selectExpr(
        "*", f"try_cast({latest_by_vintage}[year(millesime)] AS date) AS a_jour_au"
    )


def _merge_affected_transfers(
    table: Table, dvf: DataFrame, communes_df: DataFrame, batch_counts: DeliveryCounts
) -> None:
    """Recompute and upsert affected transfers, since late-arriving lines can complete, change or exclude a sale."""
    if not batch_counts:
        return
    metadata = table.notes()
    cumulative_counts = {
        vintage: metadata["lines"].get(vintage, {}) | counts
        for vintage, counts in batch_counts.items()
    }
    changes = enrich_sales_with_location(
        classify_transfers(
            summarize_affected_transfers(
                dvf, cumulative_counts, batch_counts, *_get_extra_columns(table)
            )
        ),
        communes_df,
    )
    table.upsert(
        changes,
        SALE_KEY,
        deleted="excluded",
        notes=_merge_metadata(metadata, cumulative_counts),
    )


def _merge_metadata(
    metadata: TableMetadata, updated_counts: DeliveryCounts
) -> TableMetadata:
    revisions = dict.fromkeys(updated_counts, uuid.uuid4().hex)
    return {
        "lines": metadata.get("lines", {}) | updated_counts,
        "revisions": metadata.get("revisions", {}) | revisions,
    }


def _get_pending_counts(
    line_counts: DeliveryCounts, baseline_counts: DeliveryCounts
) -> DeliveryCounts:
    """Return the entries of `line_counts` that are missing from, or higher than in, `baseline_counts`."""
    increased_counts = {
        vintage: {
            day: count
            for day, count in counts.items()
            if count > baseline_counts.get(vintage, {}).get(day, 0)
        }
        for vintage, counts in line_counts.items()
    }
    return {vintage: counts for vintage, counts in increased_counts.items() if counts}


def _filter_counts_by_delivery(
    line_counts: DeliveryCounts, delivery_date: date | None
) -> DeliveryCounts:
    day = str(delivery_date or "")
    return {
        vintage: {day: counts[day]}
        for vintage, counts in line_counts.items()
        if day in counts
    }


def _get_delivery_dates(line_counts: DeliveryCounts) -> list[date | None]:
    return [
        date.fromisoformat(day) if day else None
        for day in sorted(set().union(*line_counts.values()))
    ]


def _filter_delivery_lines(dvf: DataFrame, line_counts: DeliveryCounts) -> DataFrame:
    def build_predicate(vintage: str) -> str:
        date_literals = (
            ", ".join(f"DATE '{day}'" for day in line_counts[vintage] if day) or "NULL"
        )
        null_clause = " OR date_livraison IS NULL" if "" in line_counts[vintage] else ""
        return f"(millesime = {vintage} AND (date_livraison IN ({date_literals}){null_clause}))"

    return (
        _ensure_delivery_date(dvf)
        .filter(f"millesime IN ({', '.join(line_counts)})")
        .filter(" OR ".join(map(build_predicate, line_counts)))
    )


def _ensure_delivery_date(dvf: DataFrame) -> DataFrame:
    return (
        dvf
        if "date_livraison" in dvf.columns
        else dvf.selectExpr("*", "date(NULL) AS date_livraison")
    )


def _get_extra_columns(table: Table) -> list[str]:
    return (
        [_LAST_DELIVERY]
        if table.exists() and _LAST_DELIVERY in table.read().columns
        else []
    )


def _to_year_start_dates(years: Iterable[int]) -> list[date]:
    return [date(year, 1, 1) for year in years]
