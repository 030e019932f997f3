"""Filter out short or repetitive documents, using suffix arrays to detect repetition."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from hexastat.llm.frames import Columns, column, make_text_udf, with_struct_fields
from hexastat.llm.kernels.arrays import ranges_to_mask
from hexastat.llm.kernels.suffix_arrays import find_maximal_repeats
from hexastat.llm.kernels.text import split_lines, split_words

# The characters that count as symbols.
SYMBOLS = b"#*$%&|<>"

_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, repeat_chars long, longest_repeat long"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A repeat is a run of at least `min_repeat_words` words found at multiple offsets in a text."""

    min_words: int = 20
    min_repeat_words: int = 8
    max_repeat_word_percent: int = 30
    max_covered_fraction: float = 0.3
    max_longest_repeat: int = 200


def with_quality_checks(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add quality metrics and pass/fail flags for each full text, in one pass without a shuffle.

    Output columns:

    - `n_words`, `word_chars`: the number of words and of code points in them.
    - `n_symbols`: the number of symbol characters.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`, `repeat_chars`: the number of words covered by any repeat and of code points in them.
    - `longest_repeat`: the length of the longest run of words that occurs more than once.
    - `base_failed`: true if the text has too few words or too many repeated words.
    - `kept`: true if the base checks pass and both the repeated fraction of `word_chars` and the longest repeat
      are within their limits.

    Null or empty text gets 0 for every metric and is rejected. Rows are evaluated independently, so duplicates
    get the same result and nulls in other columns have no effect. Memory use is proportional to the longest text.
    Existing output columns are overwritten, and empty input gives empty output.
    """
    return with_struct_fields(docs, _quality_check_column(column(text_col), rules))


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that `with_quality_checks` marks as `kept`, with their columns unchanged."""
    return docs.filter(_quality_check_column(column(text_col), rules)["kept"])


def _quality_check_column(text: Column, rules: QualityRules) -> Column:
    return make_text_udf(partial(_evaluate_rules, rules=rules), _RESULT_SCHEMA)(text)


def _evaluate_rules(texts: pa.Array, rules: QualityRules) -> Columns:
    metrics = _compute_metrics(texts, rules.min_repeat_words)
    too_short = metrics["n_words"] < rules.min_words
    base_failed = too_short | (
        100 * metrics["n_repeat_words"]
        > rules.max_repeat_word_percent * metrics["n_words"]
    )
    too_many_repeat_chars = (
        metrics["repeat_chars"] > rules.max_covered_fraction * metrics["word_chars"]
    )
    passed = (
        ~base_failed
        & ~too_many_repeat_chars
        & (metrics["longest_repeat"] <= rules.max_longest_repeat)
    )
    return {**metrics, "base_failed": base_failed, "kept": passed}


def _compute_metrics(texts: pa.Array, min_repeat_words: int) -> Columns:
    words = split_words(texts)
    lines = split_lines(texts)
    code_points = (
        words.ends - words.starts - words.count_bytes(words.data & 0xC0 == 0x80)
    )
    is_symbol = np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])

    is_duplicate_line = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_duplicate_line[np.unique(lines.symbols(), return_index=True)[1]] = False

    # Symbol ids are disjoint across texts, so one suffix array covers the batch and repeats never span two texts.
    starts, lengths = find_maximal_repeats(words.symbols())
    longest_repeat = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(longest_repeat, words.owners[starts], lengths)
    meets_min_length = lengths >= min_repeat_words
    repeat_mask = ranges_to_mask(
        starts[meets_min_length],
        (starts + lengths)[meets_min_length],
        len(words.starts),
    )
    return {
        "n_words": words.counts,
        "word_chars": words.sum(code_points),
        "n_symbols": words.sum(words.count_bytes(is_symbol)),
        "n_dup_lines": lines.sum(is_duplicate_line),
        "n_repeat_words": words.sum(repeat_mask),
        "repeat_chars": words.sum(code_points * repeat_mask),
        "longest_repeat": longest_repeat,
    }
