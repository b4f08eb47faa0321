import random
import re

from pulsemill.llm import queries, templates
from pulsemill.llm.decontamination import drop_contaminated, flag_contaminated
from tests.llm.corpora import (
    documents,
    preserves_conflicting_columns,
    random_words,
    text,
    with_conflicting_columns,
)
from tests.support import frame

# Synthetic benchmark questions.
WALK_QUESTION = "Tom walks 3 miles to meet Ann. Then Tom and Ann walk 4.5 miles home. How far does Tom walk?"
CAPITAL_QUESTION = "Which river runs through the old capital?"
NUMERIC_QUESTION = "Add 1 2 3 4 5 6 7 8 9 10 11 12 13 14"
BENCHMARK_ITEMS = [
    (1, WALK_QUESTION),
    (2, CAPITAL_QUESTION),
    (3, NUMERIC_QUESTION),
    (4, WALK_QUESTION),
    (5, None),
    (6, ""),
    (7, "the old"),
]


def benchmark(spark, rows):
    return frame(spark, rows, "item_id BIGINT, text STRING")


def test_flags_leaks_only_when_slot_substitutions_are_consistent(spark):
    variant = (
        "Mia walks twelve km to meet Raj. Then Mia and Raj walk 1,200 km home. "
        "How far does Mia walk?"
    )
    cases = [
        (f"{text(1, 30)}\n{WALK_QUESTION} {text(2, 30)}", [1], False),
        (WALK_QUESTION.upper().replace(" ", "\n "), [1], False),
        (WALK_QUESTION[:68], [1], False),
        (variant, [1], True),
        (variant.replace("Then Mia", "Then Zoe"), [], False),
        (variant.replace("Raj", "Mia"), [], False),
        (variant.replace("km home", "hours home"), [], False),
        (WALK_QUESTION[:45], [], False),
        (f"{text(3, 60_000)} {CAPITAL_QUESTION} {NUMERIC_QUESTION}", [2, 3, 7], False),
        ("Scores 21 22 23 24 25 26 27 28 29 30 31 32 33 34", [], False),
        ("the old town", [7], False),
        ("the older town", [], False),
        (None, [], False),
        ("", [], False),
    ]
    rows = [(n, content) for n, (content, _, _) in enumerate(cases)]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[0], (0, ""), (None, variant)])
    )
    actual = flag_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS)).collect()
    assert len(actual) == len(rows) + 3 and preserves_conflicting_columns(actual)
    expected = {
        content: (bool(items), items, reparameterised)
        for content, items, reparameterised in cases
    }
    for row in actual:
        assert (row.contaminated, row.leaked_items, row.reparameterised) == expected[
            row.text
        ]


def test_slot_values_can_differ_in_word_count(spark):
    # The question and its variants are synthetic.
    pears_question = "If Mary Jane buys twenty five pears and eats two of them, how many pears are left?"
    cases = [
        (WALK_QUESTION.replace("Ann", "Mary Jane"), [1], True),
        (
            WALK_QUESTION.replace("3", "twenty five").replace("4.5", "Sixty-two"),
            [1],
            True,
        ),
        ("Exercise\n" + WALK_QUESTION.replace("Ann", "Mary\nJane"), [1], True),
        (
            pears_question.replace("Mary Jane", "Raj").replace("twenty five", "9"),
            [8],
            True,
        ),
        (pears_question.replace("twenty five", "9").upper(), [8], True),
        (f"Exercise {WALK_QUESTION}", [1], False),
        (
            WALK_QUESTION.replace("Ann", "Mary Jane", 1).replace("Ann", "Mary Lou"),
            [],
            False,
        ),
    ]
    docs = documents(spark, [(n, content) for n, (content, _, _) in enumerate(cases)])
    flagged_df = flag_contaminated(
        docs, benchmark(spark, [*BENCHMARK_ITEMS, (8, pears_question)])
    ).orderBy("doc_id")
    assert [
        (row.text, row.leaked_items, row.reparameterised)
        for row in flagged_df.collect()
    ] == cases


def test_flags_verbatim_copies_regardless_of_length_or_case(spark):
    # The questions are synthetic.
    chinese = (
        "一列火车从甲地开往乙地，每小时行驶六十千米，三小时后到达，两地相距多少千米？"
    )
    planets = "Which of the planets in our solar system has the most moons, and who saw the first?"
    story = f"{text(4, 20)} with Ann {text(5, 20)}. Where is Ann?"
    questions = [
        "Who wrote Middlemarch?",
        chinese,
        planets,
        story,
        "2+2=?",
        "Größe",
        "?!",
    ]
    cases = [
        (f"{text(1, 9)} who wrote\nMIDDLEMARCH {text(2, 9)}", [0]),
        ("Who wrote Hamlet?", []),
        (f"请看下题{chinese}答案如下", [1]),
        (chinese[:20], [1]),
        (chinese[:10], []),
        (planets.replace("solar system", "Solar System"), [2]),
        (planets.title(), [2]),
        (story.replace("Ann?", "Zoe?"), [3]),
        ("So 2 + 2 = 4.", [4]),
        ("It ended 2:2?!", []),
        ("So 12+23=?", []),
        ("GRÖSSE", [5]),
    ]
    docs = documents(spark, [(n, content) for n, (content, _) in enumerate(cases)])
    flagged_df = flag_contaminated(
        docs, benchmark(spark, enumerate(questions))
    ).orderBy("doc_id")
    assert [(row.text, row.leaked_items) for row in flagged_df.collect()] == cases


def reference_template(content: str, verbatim: bool) -> list[tuple[str, list[str]]]:
    """Return a (word or placeholder type, source words) pair for each template position."""
    template = []
    for token in re.findall(r"[A-Za-z]+|[0-9]+", content):
        kind = word = token.lower()
        if not verbatim and (word.isdigit() or word in templates.NUMERALS):
            kind = "<number>"
        elif not verbatim and word in templates.UNITS:
            kind = "<unit>"
        elif (
            not verbatim
            and re.match("[A-Z][a-z]", token)
            and word not in templates.SENTENCE_STARTERS
        ):
            kind = "<name>"
        if not (
            kind in ("<number>", "<name>") and template and template[-1][0] == kind
        ):
            template.append((kind, []))
        template[-1][1].append(word)
    return template


def matches_template(item: list, doc: list, offset: int) -> bool:
    matches = [
        0 <= n + offset < len(doc) and doc[n + offset][0] == token[0]
        for n, token in enumerate(item)
    ]
    width = min(8, len(item))
    starts = [
        start
        for start in range(len(item) - width + 1)
        if all(matches[start : start + width])
    ]
    positions, slots = sorted({start + n for start in starts for n in range(width)}), []
    for pos in (pos for pos in positions if item[pos][0].startswith("<")):
        (kind, item_words), (_, doc_words) = item[pos], doc[pos + offset]
        if len(item_words) == len(doc_words):
            slots += [(kind, *values) for values in zip(item_words, doc_words)]
        elif positions[0] < pos < positions[-1]:
            slots.append((kind, " ".join(item_words), " ".join(doc_words)))
    has_conflict = any(
        (a[1] == b[1] and a != b)
        or (a[0] == b[0] == "<name>" and a[2] == b[2] and a != b)
        for a in slots
        for b in slots
    )
    num_changed = sum(item_value != doc_value for _, item_value, doc_value in slots)
    return (
        len(positions) >= max(min(13, len(item)), 2 * num_changed) and not has_conflict
    )


def holds(content: str, item: str) -> bool:
    for variant, verbatim in ((item, True), (item, False), (item.upper(), False)):
        item_template, doc_template = reference_template(
            variant, verbatim
        ), reference_template(content, verbatim)
        offsets = (
            range(-len(item_template), len(doc_template))
            if verbatim or len(item_template) >= 5
            else []
        )
        if any(
            matches_template(item_template, doc_template, offset) for offset in offsets
        ):
            return True
    return False


def test_random_slot_substitutions_match_reference(spark):
    rng = random.Random(5)
    pools = [
        ["Ann", "Raj", "Mary Jane", "Zoe"],
        ["3", "12", "twenty five"],
        ["km", "hours"],
    ]

    def fill_slots(parts: list, consistent: bool = True) -> str:
        values = {part: rng.choice(pools[part % 3]) for part in range(5)}
        return " ".join(
            (
                (values[part] if consistent else rng.choice(pools[part % 3]))
                if part in values
                else part
            )
            for part in parts
        )

    sentences = (random_words(length, length) for length in range(2, 30))
    patterns = [
        [rng.choice([word, word, rng.randrange(5)]) for word in sentence]
        for sentence in sentences
    ]
    items = [fill_slots(pattern) for pattern in patterns]
    texts = []
    for n in range(250):
        body = fill_slots(
            rng.choice(patterns)[rng.choice([0, 0, 3]) :], consistent=n % 3 > 0
        )
        apply_case = rng.choice([str, str, str, str.upper, str.title])
        texts.append(
            apply_case(
                f"{rng.choice(['', 'Exercise', 'see 7'])} {body} {text(n, n % 3)}"
            )
        )
    docs = documents(spark, enumerate(texts))
    flagged_df = flag_contaminated(docs, benchmark(spark, enumerate(items)))
    expected = [
        [n for n, item in enumerate(items) if holds(content, item)] for content in texts
    ]
    assert [
        row.leaked_items for row in flagged_df.orderBy("doc_id").collect()
    ] == expected
    assert 50 < sum(map(bool, expected)) < 200


def test_item_with_null_id_drops_only_matching_rows(spark):
    docs = documents(
        spark, [(1, WALK_QUESTION), (1, "clean"), (None, WALK_QUESTION), (None, None)]
    )
    clean_df = drop_contaminated(docs, benchmark(spark, [(None, WALK_QUESTION)]))
    assert set(clean_df.collect()) == {(1, "clean"), (None, None)}


def test_empty_input(spark):
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, WALK_QUESTION)]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_query_flags_documents_sharing_an_ngram_with_the_benchmark(spark, samples):
    warehouse_dir = str(samples / "sf0.001")
    docs, items = (
        queries.read_table(spark, warehouse_dir, name).collect()
        for name in ("documents", "benchmark")
    )

    def extract_ngrams(content):
        words = re.findall(r"\w+", content.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(*(extract_ngrams(item.text) for item in items))
    flagged_df = queries.benchmark_decontamination(spark, warehouse_dir).select(
        "doc_id", "contaminated"
    )
    assert dict(flagged_df.collect()) == {
        doc.doc_id: bool(extract_ngrams(doc.text) & benchmark_ngrams) for doc in docs
    }
