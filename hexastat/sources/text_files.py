"""Read CSV and JSON files with all values preserved as strings, failing on malformed input."""

import csv
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from hexastat.functions.expressions import aliased_exprs, quoted, text_literal

# Sentinel for Spark's `nullValue` option. The default, an empty string, would make `""` indistinguishable from
# an unquoted empty field. Both code points are reserved Unicode noncharacters.
TEXT_SENTINEL = "\uffff\ufffe"


def text_schema(column_names: Iterable[str]) -> StructType:
    """Build a schema of string columns."""
    return StructType([StructField(name, StringType()) for name in column_names])


def csv_options(
    delimiter: str = ",", multiline: bool = True, line_sep: str = "\n"
) -> dict[str, str | bool]:
    """Return reader options for RFC 4180 files, with the header validated against the schema."""
    return {
        "header": True,
        "enforceSchema": False,
        "sep": delimiter,
        "lineSep": line_sep,
        "multiLine": multiline,
        "escape": '"',
        "nullValue": TEXT_SENTINEL,
        "unescapedQuoteHandling": "RAISE_ERROR",
        "mode": "FAILFAST",
    }


def _count_occurrences(expr: str, char: str) -> str:
    return (
        f"(octet_length({expr}) - octet_length(replace({expr}, {text_literal(char)})))"
    )


def find_unbalanced_quote_lines(lines: DataFrame) -> DataFrame:
    """Return the `file` of each line whose `value` has an odd number of quotes, and so opens or closes a field."""
    return lines.filter(_count_occurrences("value", '"') + " % 2 = 1").selectExpr(
        "_metadata.file_path AS file"
    )


def read_csv(
    spark: SparkSession, path: str, delimiter: str = ",", multiline: bool = True
) -> DataFrame:
    """Read a UTF-8 CSV file, or a directory of files with the same header. Unquoted empty fields are null.

    Files with multiline fields are not splittable, so each is parsed by one task. Files are still split if an
    initial scan finds no such fields. With `multiline=False`, a multiline field raises an error.
    """
    lines = spark.read.text(path, lineSep="\n")
    first_line = lines.head()
    if first_line is None:
        raise ValueError(f"{path} has no header")
    # Check for unclosed quotes, which would make Spark read the rest of the file as one field.
    unbalanced_counts = find_unbalanced_quote_lines(lines).groupBy("file").count()
    multiline_file, unclosed_quote_file = unbalanced_counts.selectExpr(
        "min(file)", "min(file) FILTER (WHERE count % 2 = 1)"
    ).first()
    if malformed_file := unclosed_quote_file if multiline else multiline_file:
        raise ValueError(f"{malformed_file} is malformed: a quote is never closed")

    header = first_line.value
    column_names = next(csv.reader([header.removesuffix("\r")], delimiter=delimiter))
    # In single-line mode, Spark would also skip whitespace-only records.
    use_multiline = (
        multiline_file is not None
        or len(column_names) == 1
        or (multiline and delimiter.isspace())
    )
    options = csv_options(
        delimiter, use_multiline, "\r\n" if header.endswith("\r") else "\n"
    )
    df = spark.read.schema(text_schema(column_names)).options(**options).csv(path)
    return _restore_null_records(df, lines) if len(column_names) == 1 else df


def _restore_null_records(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Add a null record for each empty line Spark skipped in a single-column CSV (data lines minus parsed lines)."""
    column = quoted(df.columns[0])
    (parsed_line_count,) = df.selectExpr(
        f"count(*) + coalesce(sum({_count_occurrences(column, chr(10))}), 0)"
    ).first()
    (data_line_count,) = (
        lines.select(*aliased_exprs(file="_metadata.file_path"))
        .selectExpr("count(*) - count(DISTINCT file)")
        .first()
    )
    return df.union(
        df.sparkSession.range(data_line_count - parsed_line_count).selectExpr(
            "string(NULL)"
        )
    )


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON file or directory. Each file must contain one array of records and is read by a single task.

    The schema is the union of all fields. Numbers keep their original formatting, and arrays are preserved.
    """
    # Spark stops after a file's first JSON value, silently dropping any records after it. To detect this, wrap the
    # document in an object with a random trailing key. The keys only match if the document is a single value.
    document = r"regexp_replace(value, r'\A\x{FEFF}?\s*', '')"
    sentinel_key = uuid.uuid4().hex
    keys = f"""json_object_keys(concat('{{"first":', {document}, ',"{sentinel_key}":0}}'))"""
    is_single_array = (
        f"startswith({document}, '[') AND {keys} <=> array('first', '{sentinel_key}')"
    )
    if (
        not spark.read.text(path, wholetext=True)
        .filter(f"NOT ({is_single_array})")
        .isEmpty()
    ):
        raise ValueError(
            f"{path} is malformed: a JSON document must be one array of records"
        )
    return spark.read.json(
        path,
        multiLine=True,
        primitivesAsString=True,
        allowSingleQuotes=False,
        mode="FAILFAST",
    )
