r"""Read and write TSV files with a header, for consumers that cannot use Parquet.

Null is written as ``\N`` and the empty string as ``""``. Backslashes, tabs and line breaks in
strings are escaped rather than quoted, so each record is a single line and Spark can split large
files across tasks.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace
from pyspark.sql.types import StructType

from pulsemill.sources.files import has_data, isolated_attempt_options

_TSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Escape sequences for field and record delimiters, and for characters that text parsers drop.
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\0": r"\0", "\ufeff": r"\z"}


def write_tsv(df: DataFrame, folder: str) -> None:
    """Write one TSV file per partition. Raise ``FileExistsError`` if ``folder`` contains data."""
    if has_data(df.sparkSession, folder):
        raise FileExistsError(f"{folder} is not empty")
    _transform_string_columns(df, _escape).write.options(
        **_TSV_OPTIONS, **isolated_attempt_options()
    ).csv(folder, mode="append")


def read_tsv(
    spark: SparkSession, folder: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read TSV files, failing fast on any header or value that does not match ``schema``.

    If no schema is given it is inferred, which requires an extra pass over the data.
    """
    strict_options = {
        "enforceSchema": False,
        "mode": "FAILFAST",
        "columnPruning": False,
    }
    df = spark.read.options(**_TSV_OPTIONS, **strict_options).csv(
        folder, schema, inferSchema=schema is None
    )
    return _transform_string_columns(df, _unescape)


def _transform_string_columns(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: transform(col(name)) for name in string_columns})


def _apply_replacements(text: Column, replacements: list[tuple[str, str]]) -> Column:
    return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), replacements, text)


def _escape(text: Column) -> Column:
    return _apply_replacements(text, [("\\", r"\\"), *_ESCAPES.items()])


def _unescape(text: Column) -> Column:
    # Swap escaped backslashes for a placeholder first, so they cannot start another escape sequence.
    replacements = [(sequence, character) for character, sequence in _ESCAPES.items()]
    return _apply_replacements(text, [(r"\\", r"\b"), *replacements, (r"\b", "\\")])
