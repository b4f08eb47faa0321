import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from pulsemill.llm import count_lookup, likelihood, queries
from pulsemill.llm.likelihood import TreeGrowthConfig, fit_suffix_tree, score_texts
from tests.llm.corpora import documents, random_words, text, with_conflicting_columns

END_OF_WORD = b" "


def tokens(content: str | None) -> list[bytes]:
    return [*(content or "").encode().lower().split(), END_OF_WORD]


class ReferenceTree:
    """Reference suffix tree model, implemented with dictionaries keyed by whole words."""

    def __init__(self, texts, config: TreeGrowthConfig):
        self.depth = config.max_depth
        self.after = defaultdict(Counter)
        for content in texts:
            for word, contexts in self.places(content):
                for context in contexts:
                    self.after[context][word] += 1
        self.visits = {
            context: counts.total() for context, counts in self.after.items()
        }
        min_visits = max(config.min_count, config.min_share * self.visits[()])
        selected_contexts = [
            context
            for context, visits in self.visits.items()
            if context
            and visits >= min_visits
            and self.divergence(context) >= config.min_divergence
        ]
        self.retained = {
            context[start:]
            for context in selected_contexts
            for start in range(len(context))
        }

    def places(self, content):
        words = [END_OF_WORD, *tokens(content)]
        for pos in range(1, len(words)):
            yield words[pos], [
                tuple(words[pos - n : pos]) for n in range(min(pos, self.depth) + 1)
            ]

    def divergence(self, context) -> float:
        counts, total = self.after[context], 0.0
        for word, count in counts.items():
            backoff_prob = max(self.after[context[1:]][word] - 1, 1) / (
                self.visits[context[1:]] - 1
            )
            smoothed_count = (
                max(count - 2, 0) + (len(counts) - (count == 1)) * backoff_prob
            )
            total += count * math.log(
                smoothed_count / (self.visits[context] - 1) / backoff_prob
            )
        return total

    def scores(self, content) -> tuple:
        unigram_counts = self.after[()]
        n_known = 0
        base_score = 0.0
        score = 0.0
        for word, contexts in self.places(content):
            prob = (unigram_counts[word] + 0.5) / (
                self.visits[()] + 0.5 * (len(unigram_counts) + 1)
            )
            n_known = n_known + (word in unigram_counts)
            base_score = base_score + math.log10(prob)
            for context in filter(self.retained.__contains__, contexts):
                counts = self.after[context]
                prob = (max(counts[word] - 1, 0) + len(counts) * prob) / self.visits[
                    context
                ]
            score += math.log10(prob)
        return len(tokens(content)), n_known, base_score, score


def make_patterned_text(seed: int) -> str:
    """Mix random words with phrases whose last word depends on the word three positions earlier."""
    rng = random.Random(seed)
    phrases = [
        "Salt goes with PEPPER",
        "bread goes with butter",
        *random_words(seed, 4, vocabulary=30),
    ]
    return " ".join(rng.choices(phrases, k=30))


@pytest.mark.parametrize(
    "fan_bits", [10, 2, 1], ids=["direct", "one-relay", "two-relays"]
)
def test_edge_case_scores_match_reference(spark, monkeypatch, fan_bits):
    monkeypatch.setattr(count_lookup, "FAN_BITS", fan_bits)
    monkeypatch.setattr(likelihood, "BLOCK_BYTES", 20_000)
    train_texts = [
        *(make_patterned_text(n) for n in range(60)),
        make_patterned_text(0),
        None,
        "",
        "É\x0bé É",
    ]
    rows = [
        *enumerate(train_texts),
        (3, make_patterned_text(99)),
        (None, " \t"),
        (70, text(1, 40_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows + rows[:2] * 50))
    model = fit_suffix_tree(
        with_conflicting_columns(documents(spark, enumerate(train_texts)))
    )
    reference = ReferenceTree(train_texts, TreeGrowthConfig())
    assert (b"salt", b"goes", b"with") in reference.retained
    assert (
        model.states.retained.sum() - 1
        == len(reference.retained)
        < len(model.states.tree) / 2
    )
    actual = score_texts(docs.withColumn("block", lit(0)), model).collect()
    expected = [(doc_id, *reference.scores(content)) for doc_id, content in rows]
    for scored_rows in (actual, expected):
        scored_rows.sort(key=lambda row: (str(row[0]), row[3]))
    assert actual == [pytest.approx(row) for row in expected]


@pytest.mark.parametrize(("depth", "tells_apart"), [(2, False), (3, True)])
def test_uses_predictive_long_context_when_depth_allows(spark, depth, tells_apart):
    train_df = documents(spark, [(n, make_patterned_text(n)) for n in range(40)])
    test_df = documents(
        spark, [(1, "salt goes with pepper"), (2, "salt goes with butter")]
    )
    likely, unlikely = sorted(
        score_texts(
            test_df, fit_suffix_tree(train_df, TreeGrowthConfig(depth))
        ).collect()
    )
    assert (likely.score - unlikely.score > 1) == tells_apart


def test_empty_input(spark):
    empty_df = documents(spark, [])
    model = fit_suffix_tree(empty_df)
    assert model.train_tokens == 0 and score_texts(empty_df, model).collect() == []
    assert score_texts(documents(spark, [(1, "two words")]), model).collect() == [
        (1, 3, 0, 0, 0)
    ]


def test_query_matches_reference_and_beats_baseline_on_held_out_texts(spark, samples):
    warehouse_dir = str(samples / "sf0.01")
    texts = dict(
        queries.read_table(spark, warehouse_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceTree(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids], TreeGrowthConfig()
    )
    rows = queries.language_model_scores(spark, warehouse_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            reference.visits[()],
        )
        actual = row.n_tokens, row.n_known, row.base_score, row.score
        assert actual == pytest.approx(reference.scores(texts[row.doc_id]), rel=1e-9)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
