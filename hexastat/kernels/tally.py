"""Sum weights by group and label, keeping a bounded number of rows or partial sums in memory."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hexastat.kernels.batches import factorize_groups, factorize_column

_CELLS_PER_BATCH = 100_000

# Known groups are factorized again with every batch, so their count must not greatly exceed the batch size.
_MAX_GROUPS = 50_000


def _names(label_by_value: Mapping[str, str]) -> pa.Array:
    return pa.array([*dict.fromkeys(label_by_value.values()), None], pa.string())


def encode_labels(
    batches: Iterable[pa.RecordBatch], labels: Mapping[str, Mapping[str, str] | None]
) -> Iterator[pa.RecordBatch]:
    """Encode each batch's `_values` as compact label indices to reduce the memory buffered before aggregation.

    Columns without a mapping keep their original values.
    """

    def build_lookup_table(
        label_by_value: Mapping[str, str],
    ) -> tuple[pa.Array, np.ndarray]:
        names = _names(label_by_value)
        indices = pc.index_in(
            pa.array([*label_by_value.values(), None], pa.string()), names
        ).to_numpy()
        return pa.array(label_by_value.keys(), pa.string()), indices.astype(
            np.min_scalar_type(len(names))
        )

    lookups = [
        None if mapping is None else build_lookup_table(mapping)
        for mapping in labels.values()
    ]
    for batch in filter(len, batches):
        codes, values = factorize_column(
            pa.chunked_array([pc.list_flatten(batch["_values"])])
        )
        # The columns of an input batch share one buffer. Copy the retained columns so that it can be freed.
        columns = {
            name: pa.concat_arrays([batch[name]])
            for name in batch.schema.names
            if name != "_values"
        }
        for i, (value_codes, lookup) in enumerate(
            zip(codes.reshape(len(batch), -1).T, lookups)
        ):
            if lookup is None:
                columns[f"_label_{i}"] = values.take(value_codes)
                continue
            lookup_keys, label_indices = lookup
            lookup_idx = pc.index_in(values, lookup_keys.cast(values.type)).fill_null(
                len(lookup_keys)
            )
            columns[f"_label_{i}"] = label_indices[lookup_idx.to_numpy()].take(
                value_codes
            )
        yield pa.record_batch(columns)


def _iter_label_indices(
    rows: pa.Table, labels: Mapping[str, Mapping[str, str] | None]
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield the per-row label indices and the label names for each column encoded by `encode_labels`.

    With a mapping, the last label is null and represents unmapped values. Otherwise each value is its own label.
    """
    for i, label_by_value in enumerate(labels.values()):
        column = rows[f"_label_{i}"]
        yield (
            factorize_column(column)
            if label_by_value is None
            else (column.to_numpy(), _names(label_by_value))
        )


class _RunningSums:
    """Aggregation buffer of weight sums by column and label, for as many groups as fit in `max_cells`."""

    def __init__(self, labels: Mapping[str, Mapping[str, str]], max_cells: int):
        widths = [len(_names(label_by_value)) for label_by_value in labels.values()]
        self.capacity = min(max(max_cells // sum(widths), 1), _MAX_GROUPS)
        self._groups_per_batch = max(_CELLS_PER_BATCH // sum(widths), 1)
        self._sums = [np.zeros((0, width), dtype=np.int64) for width in widths]
        self._has_label = np.zeros((len(widths), 0), dtype=bool)

    def add(
        self, batch: pa.RecordBatch, group_ids: np.ndarray, weight_col: str
    ) -> None:
        """Add the weight of each label-encoded row to its group's sums."""
        self._make_room(group_ids.max(initial=0) + 1)
        weights = batch[weight_col].to_numpy().astype(np.int64)
        for i, (sums, has_label) in enumerate(zip(self._sums, self._has_label)):
            label_indices = batch[f"_label_{i}"].to_numpy()
            width = sums.shape[1]
            np.add.at(sums.ravel(), group_ids * width + label_indices, weights)
            has_label[group_ids[label_indices < width - 1]] = True

    def drain(self, groups: pa.Table, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
        """Yield each group's keys and `cells`, then reset the buffer. `groups` must be ordered by group ID."""
        for start in range(0, len(groups), self._groups_per_batch):
            chunk = slice(start, min(start + self._groups_per_batch, len(groups)))
            blocks = [sums[chunk, :-1] for sums in self._sums]
            cells = np.hstack(blocks)
            is_null = np.repeat(
                ~self._has_label[:, chunk].T,
                [block.shape[1] for block in blocks],
                axis=1,
            )
            offsets = np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1]
            cell_lists = pa.ListArray.from_arrays(
                offsets, pa.array(cells.ravel(), mask=is_null.ravel())
            )
            yield pa.record_batch(
                {
                    **{key: groups[key][chunk].combine_chunks() for key in keys},
                    "cells": cell_lists,
                }
            )
        for sums, has_label in zip(self._sums, self._has_label):
            sums[: len(groups)], has_label[: len(groups)] = 0, False

    def _make_room(self, num_groups: int) -> None:
        allocated = self._has_label.shape[1]
        if num_groups > allocated:
            padding = (
                min(max(num_groups, allocated * 5 // 4), self.capacity) - allocated
            )
            self._has_label = np.pad(self._has_label, ((0, 0), (0, padding)))
            # Resize one column at a time to avoid holding two copies of the whole buffer.
            for i, sums in enumerate(self._sums):
                self._sums[i] = np.pad(sums, ((0, padding), (0, 0)))


def aggregate_wide(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    labels: Mapping[str, Mapping[str, str]],
    weight_col: str,
    max_cells: int,
) -> Iterator[pa.RecordBatch]:
    """Yield rows of group keys and `cells`, the weight sums ordered by column and then by label.

    Each label-encoded batch is added to the aggregation buffer and released. The buffer is flushed when a new
    group does not fit, so the output may contain several partial aggregates for the same group.
    """
    sums = _RunningSums(labels, max_cells)
    groups = None
    for batch in batches:
        while len(batch):
            combined = (
                pa.table(batch)
                if groups is None
                else pa.concat_tables([groups, pa.table(batch)])
            )
            num_known = len(combined) - len(batch)
            group_ids, first_indices = factorize_groups(combined, keys)
            # Assign IDs by first occurrence so that the known groups, prepended as one row each, keep their IDs.
            group_ids = np.argsort(np.argsort(first_indices))[group_ids]
            first_indices = np.sort(first_indices)
            end = (
                first_indices[sums.capacity]
                if len(first_indices) > sums.capacity
                else len(combined)
            )
            sums.add(batch[: end - num_known], group_ids[num_known:end], weight_col)
            groups = combined.take(first_indices[: sums.capacity])
            batch = batch[end - num_known :]
            if len(batch):
                yield from sums.drain(groups, keys)
                groups = None
    if groups is not None:
        yield from sums.drain(groups, keys)


def aggregate_long(
    rows: pa.Table,
    keys: Sequence[str],
    labels: Mapping[str, Mapping[str, str] | None],
    weight_cols: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per observed group, `variable` and `label`, with the exact sum of each weight column."""
    group_ids, first_indices = factorize_groups(rows, keys)
    groups = {key: rows[key].take(first_indices).combine_chunks() for key in keys}
    for column, (label_indices, names) in zip(
        labels, _iter_label_indices(rows, labels)
    ):
        cells = rows.select(weight_cols).append_column(
            "_cell", pa.array(group_ids * len(names) + label_indices)
        )
        sums = cells.group_by("_cell", use_threads=False).aggregate(
            [(name, "sum") for name in weight_cols]
        )
        cell_group, cell_label = np.divmod(sums["_cell"].to_numpy(), len(names))
        yield pa.record_batch(
            {
                **{key: values.take(cell_group) for key, values in groups.items()},
                "variable": pa.repeat(column, len(sums)),
                "label": names.take(cell_label),
                **{name: sums[f"{name}_sum"].combine_chunks() for name in weight_cols},
            }
        )
