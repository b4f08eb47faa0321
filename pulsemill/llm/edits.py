"""Remove lines, words or byte ranges from texts in linear time, using built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    transform,
    when,
    zip_with,
)

# Matches a word and its trailing ASCII whitespace, plus leading whitespace for the first word.
_WORD_AND_SPACE = r"\s*\S+\s*"


def without_lines(text: Column, numbers: Column) -> Column:
    """Remove the lines at the zero-based indices ``numbers``. If that is null, the text is unchanged."""
    return when(numbers.isNull(), text).otherwise(
        _join_remaining_pieces(split(text, "\n"), numbers, "\n")
    )


def without_words(text: Column, spans: Column) -> Column:
    """Remove the words in ``spans`` along with their whitespace. Null spans remove nothing.

    The spans must be sorted and non-overlapping.
    """

    def get_kept_segments(words: Column) -> Column:
        def slice_words(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(words, start + 1, greatest(end - start, lit(0))), ""
            )

        starts = array_prepend(spans["stop"], 0)
        return zip_with(starts, array_append(spans["start"], size(words)), slice_words)

    words = regexp_extract_all(text, lit(_WORD_AND_SPACE), 0)
    return when(spans.isNull(), text).otherwise(
        array_join(_evaluate_once(words, get_kept_segments), "")
    )


def without_bytes(data: Column, spans: Column) -> Column:
    """Remove the bytes in the sorted, non-overlapping ``spans``. Null spans remove nothing."""

    def get_kept_segments(content: Column) -> Column:
        def slice_bytes(start: Column, end: Column) -> Column:
            return content.substr(start + 1, end - start).cast("string")

        starts = array_prepend(spans["stop"], 0)
        return zip_with(
            starts, array_append(spans["start"], length(content)), slice_bytes
        )

    # Casts and array_join preserve raw bytes, so a span may safely split a multi-byte character.
    remaining = array_join(_evaluate_once(data, get_kept_segments), "").cast("binary")
    return when(spans.isNull(), data).otherwise(remaining)


def _join_remaining_pieces(pieces: Column, numbers: Column, separator: str) -> Column:
    def get_remaining(elements: Column) -> Column:
        indices = array_except(transform(elements, lambda _, i: i), numbers)
        return transform(indices, lambda i: elements[i])

    return array_join(_evaluate_once(pieces, get_remaining), separator)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` once for ``func``, as Spark re-evaluates a lambda's captured columns per element."""
    return transform(array(value), func)[0]
