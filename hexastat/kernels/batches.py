"""Take the Arrow batches that a task receives in the size and shape that it needs."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

MAX_TABLE_BYTES = 128 * 2**20


def rebatch(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Gather a stream of Arrow batches into tables of about `rows` rows, or fewer if they are very long."""
    held, count, size = [], 0, 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        size += batch.nbytes
        if count >= rows or size >= MAX_TABLE_BYTES:
            yield pa.Table.from_batches(held)
            held, count, size = [], 0, 0
    if count:
        yield pa.Table.from_batches(held)


def coordinates(table: pa.Table, axes: Sequence[str]) -> np.ndarray:
    """The coordinate columns as an `(axes, rows)` array; a null becomes NaN."""
    return np.array([table[axis].to_numpy() for axis in axes], dtype=float)


def factorize_column(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Number the distinct values of a column, null included: each row's number, and the values."""
    encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
    return encoded.indices.to_numpy(), encoded.dictionary


def factorize_groups(
    rows: pa.Table, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's group number, and the position of the first row of each group."""
    group = np.zeros(len(rows), dtype=np.int64)
    firsts = np.zeros(1, dtype=np.int64)
    for key in keys:
        numbers, values = factorize_column(rows[key])
        _, firsts, group = np.unique(
            group * len(values) + numbers, return_index=True, return_inverse=True
        )
    return group, firsts
