import random
from fractions import Fraction

from pulsemill.llm import line_dedup, prefix_index, queries, relays
from pulsemill.llm.line_dedup import remove_similar_lines
from pulsemill.llm.queries_sql import LINE_DEDUP_SQL
from tests.llm.corpora import (
    documents,
    sort_in_corpus_order,
    preserves_conflicting_columns,
    random_words,
    run_sql,
    with_conflicting_columns,
)


def assert_matches_reference(docs, threshold):
    seen_word_sets = set()
    expected = {}
    min_jaccard = Fraction(str(threshold))
    for doc_id, content in sort_in_corpus_order(docs):
        removed = expected[doc_id, content] = []
        for line_index, line in enumerate((content or "").split("\n")):
            words = frozenset(line.encode().lower().split())
            if words and any(
                len(words & seen) >= min_jaccard * len(words | seen)
                for seen in seen_word_sets
            ):
                removed.append(line_index)
            seen_word_sets.add(words)
    rows = remove_similar_lines(
        docs.withColumn("given", docs["text"]), threshold
    ).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.removed_lines == expected[row.doc_id, row.given]
    return rows


def make_line_variants(seed: int, length: int, count: int) -> list[str]:
    """Randomly drop and add words to generate lines on both sides of the similarity threshold."""
    rng = random.Random(seed)
    words = random_words(seed, length)
    return [
        " ".join(
            rng.sample(words, length - rng.randrange(length // 3))
            + random_words(rng.getrandbits(32), rng.randrange(length // 6 + 1))
        )
        for _ in range(count)
    ]


def test_edge_case_rows_and_varied_line_lengths(spark):
    lines = [
        line
        for length in (6, 30, 140, 290, 3_000)
        for line in make_line_variants(length, length, 25)
    ]
    rows = [
        (1, "a b c d e\n\n  \nA  b\tc d\r\nb c d e f\n"),
        (1, "a b c d e\n\n  \nA  b\tc d\r\nb c d e f\n"),
        (2, "e e d c b a"),
        (2, "é ü\nÉ Ü\nü é"),
        (None, "b c d e f\nits own"),
        (3, None),
        (4, ""),
        *((10 + n, "\n".join(lines[n::20])) for n in range(20)),
    ]
    actual = assert_matches_reference(
        with_conflicting_columns(documents(spark, rows)), 0.8
    )
    assert preserves_conflicting_columns(actual)
    deduped_texts = {row.given: row.text for row in actual}
    assert deduped_texts[rows[0][1]] == "a b c d e\n\n  \nb c d e f\n"
    assert (deduped_texts["e e d c b a"], deduped_texts[None], deduped_texts[""]) == (
        "",
        None,
        "",
    )


def test_finds_all_matches_with_many_near_duplicates_and_small_vocabulary(
    spark, monkeypatch
):
    monkeypatch.setattr(prefix_index, "_CROWD_IN_STEP", 25)
    monkeypatch.setattr(prefix_index, "_CROWD_IN_ALL", 40)
    lines = make_line_variants(1, 24, 300) + [
        " ".join(random_words(n, 2 + n % 9, 25)) for n in range(400)
    ]
    assert_matches_reference(
        documents(spark, [(n * 13 % 701, line) for n, line in enumerate(lines)]), 0.7
    )


def test_finds_all_matches_with_small_vocabulary_tile_size_and_fan_out(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_TILE_ENTRIES", 16)
    monkeypatch.setattr(relays, "FAN_OUT", 2)
    lines = [" ".join(random_words(n, 12, 16)) for n in range(400)]
    rows = assert_matches_reference(
        documents(spark, enumerate(lines)).repartition(5), 0.8
    )
    assert 0 < sum(len(row.removed_lines) for row in rows) < len(lines) - 50


def test_empty_input(spark):
    assert remove_similar_lines(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, samples):
    actual = queries.line_dedup(spark, str(samples / "sf0.001")).collect()
    assert sorted(actual) == run_sql(samples / "sf0.001", LINE_DEDUP_SQL)
