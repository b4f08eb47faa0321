from pyspark.sql.functions import col

from pulsemill.llm.edits import without_bytes, without_lines, without_words

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def apply_edit(
    spark, edit_fn, column_types: tuple[str, str], cases: list[tuple]
) -> list:
    df = spark.createDataFrame(
        cases, "given {}, cuts {}".format(*column_types)
    ).coalesce(1)
    return [row[0] for row in df.select(edit_fn(col("given"), col("cuts"))).collect()]


def test_removes_lines(spark):
    large_case = ("a\nb\n" * 100_000, list(range(0, 200_000, 2)))
    cases = [
        ("a\n\nb\r\nc\n", [0, 3]),
        ("a", [0]),
        ("", []),
        ("a\n", None),
        (None, None),
        large_case,
    ]
    expected = ["\nb\r\n", "", "", "a\n", None, "b\n" * 100_000]
    assert apply_edit(spark, without_lines, ("string", "array<int>"), cases) == expected


def test_removes_words(spark):
    large_case = (
        "a b " * 100_000,
        [(start, start + 1) for start in range(0, 200_000, 2)],
    )
    whitespace_case = (" a\tb\u00a0c \nd\x0be ", [(0, 1), (2, 3)])
    cases = [whitespace_case, ("a b", [(0, 2)]), (" ", None), (None, None), large_case]
    expected = ["b\u00a0c \ne ", "", " ", None, "b " * 100_000]
    assert apply_edit(spark, without_words, ("string", SPANS_TYPE), cases) == expected


def test_removes_bytes_even_inside_multibyte_characters(spark):
    large_case = (
        b"ab" * 100_000,
        [(start, start + 1) for start in range(0, 200_000, 2)],
    )
    cases = [("é€\0".encode(), [(1, 3)]), (b"abc", [(0, 1), (2, 3)])]
    cases += [(b"a", [(0, 1)]), (b"", None), large_case]
    expected = [b"\xc3\x82\xac\0", b"b", b"", b"", b"b" * 100_000]
    assert apply_edit(spark, without_bytes, ("binary", SPANS_TYPE), cases) == expected
