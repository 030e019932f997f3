"""Deduplicate lines across documents by probing a sharded minimal perfect hash of the corpus's lines."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexastat.functions.expressions import aliased_exprs, quoted
from hexastat.llm.frames import (
    HOT_KEYS,
    Columns,
    column,
    flat_map_texts,
    materialize_step,
    make_text_udf,
    select_versioned_texts,
    with_lookup_fields,
)
from hexastat.llm.kernels.arrays import counts_to_offsets, run_offsets
from hexastat.llm.kernels.perfect_hash import PerfectHash
from hexastat.llm.kernels.text import split_lines
from hexastat.operators.skew import slice_and_replicate

LINES_PER_SHARD = 500_000

# Whitespace trimmed from both ends of a line: space and the control characters from tab to carriage return.
BLANKS = " \t\n\v\f\r"

# Each shard array is serialized as one binary value. Only lines with a count above 1 have an owner.
_SHARD_ARRAY_DTYPES = {
    "bits": "<u8",
    "level_words": "<i8",
    "fingerprints": "<u4",
    "counts": "<u2",
    "owners": "<i8",
}
MAX_COUNT = 2**16 - 1


@dataclass(frozen=True)
class LineIndex:
    """Index of the distinct line keys in a corpus, using about 6.5 bytes per key and one row of arrays per shard.

    Each slot stores a 32-bit fingerprint and the number of rows containing the key, capped at `MAX_COUNT`. Repeated
    keys also store an owner: the smallest id among those rows. The keys themselves are not stored.
    """

    shards: DataFrame
    shard_count: int

    @classmethod
    def of(
        cls, line_hashes: DataFrame, lines_per_shard: int = LINES_PER_SHARD
    ) -> "LineIndex":
        """Build an index from the materialized output of `compute_line_hashes`.

        Counts are partially aggregated before the shuffle, so frequent lines do not cause skew.
        """
        shuffle_partitions = int(
            line_hashes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        shard_count = max(
            2 * shuffle_partitions, math.ceil(line_hashes.count() / lines_per_shard)
        )
        key_stats = (
            line_hashes.filter("is_first")
            .groupBy("high", "low")
            .agg(*aliased_exprs(count="count(*)", owner="min(id)"))
        )
        schema = "shard long, " + ", ".join(
            f"{name} binary" for name in _SHARD_ARRAY_DTYPES
        )
        shards = (
            _with_shard(key_stats, shard_count)
            .groupBy("shard")
            .applyInArrow(_build_shard, schema)
        )
        return cls(materialize_step(shards), shard_count)

    def repeats(self, line_hashes: DataFrame) -> DataFrame:
        """Return `id`, `version`, `line`, `count` and `owner` for each materialized line hash with a repeated key.

        Probes are shuffled to their shard, so no executor needs the whole index. Shards skewed by a frequent line
        are replicated, and their probes are distributed across the replicas. Lookups of indexed keys are always
        correct; other keys have a false positive rate of 1 in 2^32.
        """
        probes = _with_shard(line_hashes, self.shard_count).drop("is_first")
        probes_per_slice = math.ceil(1.5 * line_hashes.count() / self.shard_count) + 1
        skewed_shards = (
            probes.groupBy("shard")
            .agg(*aliased_exprs(_slices=f"ceil(count(*) / {probes_per_slice})"))
            .filter("_slices > 1")
        )
        hot_shards = F.broadcast(
            materialize_step(
                skewed_shards.orderBy(F.desc("_slices"), "shard").limit(HOT_KEYS)
            )
        )
        salted_dfs = slice_and_replicate(probes, self.shards, ["shard"], hot_shards)
        probes, shards = (df.groupBy("shard", "_slice") for df in salted_dfs)
        return probes.cogroup(shards).applyInArrow(
            _probe_shard, "id long, version long, line int, count int, owner long"
        )


def compute_line_hashes(
    docs: DataFrame, min_chars: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return `id`, `version`, `line` number and a 128-bit hash for each line key of at least `min_chars` code points.

    The key is the line with ASCII whitespace trimmed and ASCII letters lowercased. `is_first` marks the first
    occurrence of a key within a text.
    """
    schema = "id long, version long, line int, high long, low long, is_first boolean"
    return flat_map_texts(
        select_versioned_texts(docs, id_col, text_col),
        partial(_hash_lines, min_chars=min_chars),
        schema,
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 10,
    min_documents: int = 2,
    lines_per_shard: int = LINES_PER_SHARD,
    id_col: str = "doc_id",
    text_col: str = "text",
    counts: bool = True,
) -> DataFrame:
    """Drop lines whose key occurs in at least `min_documents` rows, keeping them only under the smallest such id.

    Each text is replaced by its remaining lines, joined with line feeds. If `counts` is set, adds `n_lines` (the
    original line count) and `n_dropped`, overwriting any existing columns with those names.

    A null or empty text counts as one empty line and is unchanged. Rows with the same id are not deduplicated
    against each other, and each is evaluated on its own text, so duplicate rows get identical results. Rows with a
    null id are neither counted nor modified. Empty input produces empty output.
    """
    if not 2 <= min_documents <= MAX_COUNT:
        raise ValueError(f"min_documents must be from 2 to {MAX_COUNT}")
    line_hashes = materialize_step(
        compute_line_hashes(docs, min_chars, id_col, text_col)
    )
    duplicates = (
        LineIndex.of(line_hashes, lines_per_shard)
        .repeats(line_hashes)
        .filter(f"count >= {min_documents} AND id > owner")
    )
    lines_to_drop = materialize_step(
        duplicates.groupBy("id", "version").agg(
            *aliased_exprs(lines="collect_set(line)")
        )
    )
    schema = f"{quoted(text_col)} string" + (
        ", n_lines long, n_dropped long" if counts else ""
    )
    remove_lines_udf = make_text_udf(partial(_remove_lines, text_col=text_col), schema)
    return with_lookup_fields(
        docs,
        id_col,
        lines_to_drop,
        lambda match: remove_lines_udf(column(text_col), match["lines"]),
        text_col,
    )


def _with_shard(line_hashes: DataFrame, shard_count: int) -> DataFrame:
    return line_hashes.withColumn("shard", F.pmod("high", F.lit(shard_count)))


def _get_hash_halves(line_hashes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return line_hashes["high"].to_numpy().view(np.uint64), line_hashes[
        "low"
    ].to_numpy().view(np.uint64)


def _hash_lines(batch: pa.RecordBatch, min_chars: int) -> Columns:
    lines = split_lines(batch["text"])
    keys = pc.ascii_lower(pc.ascii_trim(lines.values().view(pa.large_string()), BLANKS))
    eligible_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    digests = map(
        xxhash.xxh3_128_digest,
        keys.take(eligible_idx).view(pa.large_binary()).to_numpy(False),
    )
    high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    text_idx = lines.owners[eligible_idx]
    order = np.lexsort((low, high))
    is_first = np.zeros(len(eligible_idx), dtype=bool)
    is_first[order[run_offsets(high[order], low[order], text_idx[order])[:-1]]] = True
    line_numbers = eligible_idx - lines.offsets[text_idx]
    doc_keys = {name: batch[name].take(text_idx) for name in ("id", "version")}
    return {
        **doc_keys,
        "line": line_numbers,
        "high": high,
        "low": low,
        "is_first": is_first,
    }


def _build_shard(keys: pa.Table) -> pa.Table:
    high, low = _get_hash_halves(keys)
    perfect_hash = PerfectHash.of(high, low)
    slot_order = np.argsort(perfect_hash.slots(high, low))
    counts = np.minimum(keys["count"].to_numpy()[slot_order], MAX_COUNT)
    owners = keys["owner"].to_numpy()[slot_order][counts > 1]
    arrays = {
        **perfect_hash._asdict(),
        "fingerprints": low[slot_order],
        "counts": counts,
        "owners": owners,
    }
    serialized = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _SHARD_ARRAY_DTYPES.items()
    }
    return pa.table({"shard": keys["shard"][:1], **serialized})


def _probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    arrays = {
        name: np.frombuffer(b"".join(shard[name].to_pylist()), dtype)
        for name, dtype in _SHARD_ARRAY_DTYPES.items()
    }
    high, low = _get_hash_halves(probes)
    slots = PerfectHash(arrays["bits"], arrays["level_words"]).slots(high, low)
    is_repeated = arrays["counts"] > 1
    hits = np.flatnonzero(slots >= 0)
    hits = hits[
        is_repeated[slots[hits]]
        & (arrays["fingerprints"][slots[hits]] == low[hits].astype(np.uint32))
    ]
    counts = arrays["counts"][slots[hits]]
    owners = arrays["owners"][counts_to_offsets(is_repeated)[slots[hits]]]
    matches = {name: probes[name].take(hits) for name in ("id", "version", "line")}
    return pa.table({**matches, "count": counts.astype(np.int32), "owner": owners})


def _remove_lines(texts: pa.Array, numbers: pa.Array, text_col: str) -> Columns:
    lines = split_lines(texts)
    text_idx = numbers.value_parent_indices().to_numpy()
    line_numbers = numbers.flatten().to_numpy()
    drop_mask = np.zeros(len(lines.starts), dtype=bool)
    drop_mask[
        (lines.offsets[text_idx] + line_numbers)[line_numbers < lines.counts[text_idx]]
    ] = True
    cleaned = pc.if_else(texts.is_valid(), lines.joined(b"\n", ~drop_mask), None)
    return {
        text_col: cleaned,
        "n_lines": lines.counts,
        "n_dropped": lines.sum(drop_mask),
    }
