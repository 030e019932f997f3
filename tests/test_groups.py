"""Tests for per-group operators, including skewed groups too large for a single task."""

import random
import tracemalloc
from collections import Counter
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest

from hexastat.operators import crosstab
from hexastat.operators.crosstab import weighted_counts, weighted_crosstab
from hexastat.operators.ranking import get_nearest_to_centroid, get_dominant_category
from hexastat.operators.reshape import (
    unpivot_measures,
    pivot_sums,
    get_pivot_values,
    roll_up,
)
from hexastat.operators.skew import (
    slice_and_replicate,
    salted_left_join,
    with_group_totals,
    with_previous,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    create_string_df,
)


@pytest.mark.parametrize("limit", [20, 1_000_000])
def test_previous_row_is_found_across_blocks(spark, limit):
    sizes = {"hot": 200, None: 50, "small": 3, "single": 1}
    rows = [
        (name, position, f"{name} {position}")
        for name, size in sizes.items()
        for position in range(size)
    ]
    random.Random(1).shuffle(rows)
    lagged_df = with_previous(
        create_df(spark, "name string, turn int, note string", rows),
        "name",
        ["turn"],
        ["note"],
        limit,
    )
    assert_rows_equal(
        collect_sorted_rows(lagged_df, "note", "previous.note"),
        [
            (note, f"{name} {position - 1}" if position else None)
            for name, position, note in rows
        ],
    )


def test_group_totals_are_added_to_every_row(spark):
    df = spark.range(300).selectExpr(
        "id",
        "CASE WHEN id < 200 THEN 'hot' WHEN id < 299 THEN NULL ELSE 'one' END AS name",
    )
    totals_df = with_group_totals(
        df, "name", ["id"], {"size": ("sum", "1"), "least": ("min", "id")}, salts=7
    )
    assert_rows_equal(
        collect_sorted_rows(totals_df.groupBy("name", "size", "least").count()),
        [("hot", 200, 0, 200), (None, 99, 200, 99), ("one", 1, 299, 1)],
    )


def test_salted_left_join_matches_plain_left_join(spark):
    df = spark.range(300).selectExpr("id", "nullif(least(id, 5), 0) AS key")
    lookup_df = spark.range(3, 8).selectExpr("id AS key", "-id AS found")
    expected = df.join(lookup_df, "key", "left")
    assert collect_sorted_rows(
        salted_left_join(df, lookup_df, ["key"], ["id"], salts=7), *expected.columns
    ) == collect_sorted_rows(expected)


def test_hot_key_is_salted_evenly_and_matching_rows_are_replicated(spark):
    df = spark.range(4001).selectExpr("id", "if(id = 0, 'cold', NULL) AS key")
    slices_df = create_df(spark, "key string, _slices bigint", [(None, 4)])
    salted_df, replicated_df = slice_and_replicate(
        df, df.select("key").distinct(), ["key"], slices_df
    )
    sizes_df = salted_df.groupBy("key", "_slice").count()
    assert (
        collect_sorted_rows(sizes_df, "key", "_slice")
        == collect_sorted_rows(replicated_df)
        == [("cold", 0), *((None, n) for n in range(4))]
    )
    assert max(collect_sorted_rows(sizes_df, "count")) < (1100,)


def test_dominant_category_sums_weights_and_breaks_ties(spark):
    rows = [
        ("sum", "a", 3),
        ("sum", "b", 2),
        ("sum", "b", 2),
        ("tie", None, 5),
        ("tie", "z", 5),
        ("tie", "y", 5),
    ]
    rows += [("unknown", "a", None), ("unknown", None, -1)]
    result_df = get_dominant_category(
        create_df(spark, "name string, category string, weight int", rows),
        ["name"],
        "category",
        "weight",
    )
    assert collect_sorted_rows(result_df) == [
        ("sum", "b", 4, 7),
        ("tie", "y", 5, 15),
        ("unknown", None, -1, -1),
    ]


def test_nearest_to_centroid_ignores_floating_point_noise(spark):
    rows = [
        ("pair", "b", 0.1, 0.3, 1),
        ("pair", "a", 0.7, 0.6, 1),
        ("pair", "0", None, None, 9),
    ]
    rows += [
        ("weighted", "a", 0.0, 0.0, 1),
        ("weighted", "b", 4.0, 0.0, 3),
        ("lost", "b", None, None, 1),
        ("lost", "a", None, None, 1),
    ]
    members_df = create_df(
        spark, "name string, member string, x double, y double, rows int", rows
    )
    nearest_df = get_nearest_to_centroid(
        members_df, ["name"], "x", "y", "rows", ties="member"
    )
    assert_rows_equal(
        collect_sorted_rows(nearest_df, "name", "member", "mean_x"),
        [("pair", "a", 0.4), ("weighted", "b", 3.0), ("lost", "a", None)],
    )


def test_special_pivot_values_round_trip_through_storage(spark, warehouse):
    values = ["O.R.L.", "o.r.l.", "area", "", "it's `x`, é " + "long " * 20]
    rows = [("01", value, float(n)) for n, value in enumerate(values, 1)] + [
        (None, "O.R.L.", None),
        ("02", None, 9.0),
    ]
    wide_df = pivot_sums(
        create_df(spark, "area string, job string, people double", rows),
        ["area"],
        "job",
        {"people": ""},
    )
    long_df = unpivot_measures(
        warehouse.table("wide").write(wide_df).read(), "job", ["people"]
    )
    assert_rows_equal(
        collect_sorted_rows(long_df),
        rows[:5] + [(area, value, 0.0) for area in (None, "02") for value in values],
    )


def test_pivot_without_values_preserves_rows(spark):
    wide_df = pivot_sums(
        create_df(spark, "area string, job string, people double", [("01", None, 1.0)]),
        ["area"],
        "job",
        {"people": ""},
    )
    assert (
        collect_sorted_rows(wide_df) == [("01",)]
        and unpivot_measures(wide_df, "job", ["people"]).count() == 0
    )


def test_too_many_pivot_values_are_rejected(spark):
    with pytest.raises(ValueError, match="too many"):
        get_pivot_values(
            create_string_df(spark, "job", [("a",), ("b",), ("c",)]), "job", limit=2
        )


def test_roll_up_drops_null_keys_and_keeps_null_sums(spark):
    df = create_df(
        spark,
        "parent string, count int",
        [("a", 1), ("a", None), ("b", None), (None, 5)],
    )
    assert collect_sorted_rows(roll_up(df, ["parent"], ["count"])) == [
        ("a", 1),
        ("b", None),
    ]


def test_weighted_aggregations_match_python_reference(spark):
    rng = random.Random(2)
    labels = {"1": "one", "01": "one", "2": "two", "3": "unused"}
    rows = [
        (
            rng.choice(["a", "b", None]),
            rng.choice(["1", "01", "2", "?", None]),
            rng.randrange(10**12),
        )
        for _ in range(500)
    ]
    answers_df = create_df(
        spark, "area string, answer string, weight bigint", [*rows, ("silent", "?", 4)]
    ).repartition(3)
    sums = Counter()
    for area, answer, weight in rows:
        sums[area, labels.get(answer)] += weight

    wide_df = weighted_crosstab(answers_df, ["area"], {"answer": labels}, "weight")
    assert wide_df.columns == ["area", "one", "two", "unused"]
    assert_rows_equal(
        collect_sorted_rows(wide_df),
        [(a, sums[a, "one"], sums[a, "two"], 0) for a in ("a", "b", None)]
        + [("silent", None, None, None)],
    )
    long_df = weighted_counts(
        answers_df, ["area"], {"answer": labels}, ["weight"]
    ).drop("variable")
    assert_rows_equal(
        collect_sorted_rows(long_df),
        [(*key, total) for key, total in sums.items()] + [("silent", None, 4)],
    )


def test_decimal_weights_are_summed_exactly(spark):
    rows = [("x", Decimal("0.1"))] * 25 + [("y", None)]
    counts_df = weighted_counts(
        create_df(spark, "answer string, weight decimal(38, 20)", rows),
        [],
        {"answer": None},
        ["weight"],
    )
    assert collect_sorted_rows(counts_df, "label", "weight") == [
        ("x", Decimal("2.5")),
        ("y", None),
    ]


def profile_large_task(spark, monkeypatch, operator, weight):
    """Run an operator's `mapInArrow` function on 250,000 rows of 60 answers each.

    Return the partial aggregates and the peak memory usage in bytes, sampled before each input batch.
    """
    labels = {f"q{i}": {"001": f"yes{i}"} for i in range(60)}
    answers_df = spark.range(1).selectExpr(
        "1L AS weight", *(f"'001' AS {name}" for name in labels)
    )
    udfs = []
    memory_samples = []
    map_in_arrow = type(answers_df).mapInArrow
    monkeypatch.setattr(
        type(answers_df),
        "mapInArrow",
        lambda df, *args: udfs.append(args[0]) or map_in_arrow(df, *args),
    )
    operator(answers_df.selectExpr("*", "'a' AS area"), ["area"], labels, weight)
    template = pa.record_batch(
        {"area": ["a"], "weight": [1], "_values": [["001"] * 60]}
    )
    baseline_bytes = pa.total_allocated_bytes()

    def generate_batches():
        for _ in range(25):
            memory_samples.append(
                pa.total_allocated_bytes()
                - baseline_bytes
                + tracemalloc.get_traced_memory()[0]
            )
            yield pa.ipc.read_record_batch(
                template.take(np.zeros(10_000, dtype=int)).serialize(), template.schema
            )

    tracemalloc.start()
    try:
        return pa.Table.from_batches(udfs[0](generate_batches())), max(memory_samples)
    finally:
        tracemalloc.stop()


def test_weighted_counts_does_not_buffer_raw_strings(spark, monkeypatch):
    partial_sums, peak_bytes = profile_large_task(
        spark, monkeypatch, weighted_counts, ["weight"]
    )
    assert partial_sums["weight"].to_pylist() == [250_000] * 60 and peak_bytes < 40e6


def test_weighted_crosstab_does_not_buffer_raw_strings(spark, monkeypatch):
    partial_sums, peak_bytes = profile_large_task(
        spark, monkeypatch, weighted_crosstab, "weight"
    )
    assert partial_sums["cells"].to_pylist() == [[250_000] * 60] and peak_bytes < 40e6


def test_crosstab_task_memory_is_bounded_for_high_cardinality_keys(spark, monkeypatch):
    num_areas = 30_000
    labels = {
        f"q{i}": {str(code): f"q{i}_{code}" for code in range(9)} for i in range(60)
    }
    answers_df = spark.range(1).selectExpr(
        "id AS area", "1L AS weight", *(f"'0' AS {name}" for name in labels)
    )
    udfs = []
    memory_samples = []
    map_in_arrow = type(answers_df).mapInArrow
    monkeypatch.setattr(
        type(answers_df),
        "mapInArrow",
        lambda df, *args: udfs.append(args[0]) or map_in_arrow(df, *args),
    )
    weighted_crosstab(answers_df, ["area"], labels, "weight")
    constant_columns = {
        "weight": np.ones(10_000, dtype=np.int64),
        "_values": pa.array([["0"] * 60] * 10_000),
    }
    batches = (
        pa.record_batch({"area": ids % num_areas, **constant_columns})
        for ids in np.arange(2 * num_areas).reshape(6, -1)
    )
    totals = np.zeros((num_areas, 540), dtype=np.int64)
    baseline_bytes = pa.total_allocated_bytes()

    tracemalloc.start()
    try:
        for partial_sums in udfs[0](batches):
            memory_samples.append(
                pa.total_allocated_bytes()
                - baseline_bytes
                + tracemalloc.get_traced_memory()[1]
            )
            np.add.at(
                totals,
                partial_sums["area"].to_numpy(),
                partial_sums["cells"].flatten().to_numpy().reshape(-1, 540),
            )
    finally:
        tracemalloc.stop()
    assert (totals == ([2] + [0] * 8) * 60).all()
    assert max(memory_samples) < 60e6


@pytest.mark.parametrize("cells", [1, 35, 1000])
def test_crosstab_is_independent_of_aggregation_buffer_size(spark, monkeypatch, cells):
    monkeypatch.setattr(crosstab, "CELLS_PER_TALLY", cells)
    session = spark.newSession()
    rng = random.Random(3)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    labels = {"first": {"1": "one", "2": "two"}, "second": {"1": "yes"}}
    group_keys = [
        (area, tract) for area in ("a", "b", "", None) for tract in (*range(12), None)
    ]
    rows = [
        (
            *rng.choice(group_keys),
            *rng.choices(["1", "2", "?", None], k=2),
            rng.randrange(-2, 5),
        )
        for _ in range(200)
    ]

    def compute_expected_cells(key):
        for column, codes in enumerate(labels.values(), start=2):
            matches = [row for row in rows if row[:2] == key and row[column] in codes]
            yield from (
                (
                    sum(row[-1] for row in matches if row[column] == code)
                    if matches
                    else None
                )
                for code in codes
            )

    answers_df = create_df(
        session,
        "area string, tract int, first string, second string, weight bigint",
        rows,
    ).coalesce(1)
    wide_df = weighted_crosstab(answers_df, ["area", "tract"], labels, "weight")
    assert_rows_equal(
        collect_sorted_rows(wide_df),
        [(*key, *compute_expected_cells(key)) for key in {row[:2] for row in rows}],
    )
