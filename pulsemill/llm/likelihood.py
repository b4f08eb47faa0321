"""Text likelihood scoring with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The tree holds frequent contexts, up to a maximum length, whose next-word distribution differs from
that of the next shorter context. Each token is predicted from the longest such context that
immediately precedes it.

The number of contexts is bounded, so they are serialized with each task. Next-word counts grow with
the corpus, so they stay in a distributed table that blocks of texts query by key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, octet_length, pmod, xxhash64, zeroifnull

from pulsemill.llm.context_tree import (
    END_TOKEN,
    ROOT_STATE,
    ContextTree,
    hash_state_word_pairs,
    tokenize_texts,
)
from pulsemill.llm.count_lookup import (
    QUESTIONS,
    Shards,
    lookup_counts,
    assign_tasks_round_robin,
)
from pulsemill.llm.documents import text_or_empty
from pulsemill.llm.ragged import lengths_to_offsets
from pulsemill.llm.texts import batch_by_size, text_chunks
from pulsemill.scratch import apply_join_hint, checkpoint_to_parquet

BLOCK_BYTES = 8 << 20
# Approximate targets per shard: count rows stored, and bytes of text it serves lookups for.
_SHARD_ROWS, _SHARD_BYTES = 1 << 20, 16 << 20
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class TreeGrowthConfig:
    """Thresholds that control which contexts are included in the tree.

    A candidate has at most ``max_depth`` words and precedes at least ``min_count`` training tokens
    and at least ``min_share`` of them, so there are at most ``max_depth / min_share`` candidates.
    A candidate and its suffixes are retained if its divergence is at least ``min_divergence`` nats.
    """

    max_depth: int = 3
    min_share: float = 1e-5
    min_count: int = 10
    min_divergence: float = 5.0


@dataclass(frozen=True)
class ContextStates:
    """Candidate contexts, with a ``retained`` mask and distinct next-word counts (``kinds``).

    In the empty context, a word with count c has probability (c + 0.5) / (N + 0.5 (V + 1)), for N
    tokens and vocabulary size V. Other contexts use absolute discounting: each count is reduced by
    one, and the freed mass is redistributed according to the parent context's distribution.
    """

    tree: ContextTree
    kinds: np.ndarray
    retained: np.ndarray

    def steps(
        self, tokens: np.ndarray
    ) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """Return the tree traversal filtered to retained states, and its (state, word) keys."""
        steps = []
        for positions, states in self.tree.walk(tokens):
            is_retained = self.retained[states]
            steps.append((positions[is_retained], states[is_retained]))
        return steps, np.concatenate(
            [
                hash_state_word_pairs(states, tokens[positions])
                for positions, states in steps
            ]
        )

    def measure(
        self, texts: pa.ChunkedArray, responses: pa.Table
    ) -> dict[str, np.ndarray]:
        """Score a block of texts using the responses to its count lookups."""
        tokens, offsets = _tokenize_in_chunks(texts)
        steps, keys = self.steps(tokens)
        step_ends = np.cumsum([len(positions) for positions, _ in steps])
        unigram_counts, *context_counts = np.split(
            lookup_counts(keys, responses), step_ends[:-1]
        )
        base_probs = (unigram_counts + 0.5) / (
            self.tree.visits[ROOT_STATE] + 0.5 * (self.kinds[ROOT_STATE] + 1)
        )
        probs = base_probs.copy()
        for (positions, states), counts in zip(steps[1:], context_counts):
            smoothed = np.maximum(counts - 1, 0) + self.kinds[states] * probs[positions]
            probs[positions] = smoothed / self.tree.visits[states]
        terms = {
            "n_known": unigram_counts > 0,
            "base_score": np.log10(base_probs),
            "score": np.log10(probs),
        }
        sums = {
            name: np.add.reduceat(values, offsets[:-1])
            for name, values in terms.items()
        }
        return {"n_tokens": np.diff(offsets), **sums}


@dataclass(frozen=True)
class SuffixTreeModel:
    """Context states and the ``followers`` table, with a ``count`` per ``state`` and ``word``."""

    states: ContextStates
    followers: DataFrame

    @property
    def train_tokens(self) -> int:
        return int(self.states.tree.visits[ROOT_STATE])


def fit_suffix_tree(
    docs: DataFrame, config: TreeGrowthConfig = TreeGrowthConfig()
) -> SuffixTreeModel:
    """Fit the model on all tokens of all rows, with one pass over the texts per context length.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Null texts
    are treated as empty, and duplicate rows are each counted. Contexts never cross text boundaries.
    """
    texts = docs.select(text_or_empty())
    count = col("count")
    counts_by_depth = [
        checkpoint_to_parquet(_count_next_words(texts, ContextTree.root(), 0))
    ]
    tree = ContextTree.root(counts_by_depth[0].agg(zeroifnull(F.sum(count))).first()[0])
    is_frequent = count >= max(
        2, config.min_count, config.min_share * int(tree.visits[ROOT_STATE])
    )
    is_extendable = (col("word") != END_TOKEN) | (col("state") == ROOT_STATE)
    for depth in range(1, config.max_depth + 1):
        pairs = counts_by_depth[-1].filter(is_frequent & is_extendable).toArrow()
        if not pairs.num_rows:
            break
        pairs = pairs.sort_by([("state", "ascending"), ("word", "ascending")])
        tree = tree.extended(*(column.to_numpy() for column in pairs.columns))
        # Smoothing subtracts one from every count, so singleton pairs need not be stored.
        counts_by_depth.append(
            checkpoint_to_parquet(
                _count_next_words(texts, tree, depth).filter(count > 1)
            )
        )
    followers = reduce(DataFrame.union, counts_by_depth)
    return SuffixTreeModel(
        _prune_contexts(tree, followers, config.min_divergence), followers
    )


def score_texts(docs: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per document.

    ``score`` is the text's log10 probability under the model, and ``base_score`` is its log10
    unigram probability (empty context only). ``n_known`` counts the tokens seen in training.

    Texts are never truncated. A null text is treated as empty and has only the end token. Scores
    depend only on the text, so ids may be null or duplicated; rows are deduplicated on id and text.
    Empty input gives empty output, and other columns are ignored. A model fitted on empty input has
    no known tokens and scores every text 0.
    """
    states = model.states
    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    (total_bytes,) = texts.agg(zeroifnull(F.sum(octet_length("text") + 8))).first()
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(shuffle_partitions, total_bytes // BLOCK_BYTES + 1)
    n_shards = max(
        shuffle_partitions,
        total_bytes // _SHARD_BYTES + model.followers.count() // _SHARD_ROWS,
    )
    shards = Shards((n_shards - 1).bit_length())

    def build_requests(block: pa.Table) -> pa.Table:
        _, keys = states.steps(_tokenize_in_chunks(block["text"])[0])
        return shards.questions(block["place"][0].as_py(), keys)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return pa.table(
            {"doc_id": block["doc_id"], **states.measure(block["text"], responses)}
        )

    block_id = pmod(xxhash64("doc_id", "text"), n_blocks)
    locally_deduped = texts.mapInArrow(_drop_local_duplicates, texts.schema)
    blocks = (
        assign_tasks_round_robin(locally_deduped, block_id, n_blocks)
        .distinct()
        .groupBy("task", "place")
    )
    responses = shards.answers(
        blocks.applyInArrow(build_requests, QUESTIONS),
        model.followers,
        _state_word_keys,
    )
    responses_by_block = assign_tasks_round_robin(
        responses, col("block"), n_blocks
    ).groupBy("task", "place")
    return blocks.cogroup(responses_by_block).applyInArrow(score_block, _SCORES)


def _count_next_words(texts: DataFrame, tree: ContextTree, depth: int) -> DataFrame:
    """Count each (``state``, ``word``) pair at one depth, pre-aggregating before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in batch_by_size(
            text_chunks(batches), BLOCK_BYTES, lambda chunk: chunk.nbytes
        ):
            tokens, _ = _tokenize_in_chunks(pa.Table.from_batches(chunks)["text"])
            for positions, states in islice(tree.walk(tokens), depth, depth + 1):
                pairs = pa.table(
                    {"state": states, "word": tokens[positions].view(np.int64)}
                )
                groups = pairs.group_by(["state", "word"], use_threads=False)
                yield from groups.aggregate([([], "count_all")]).to_batches()

    partial_counts = texts.mapInArrow(
        count_partition, "state int, word long, count_all long"
    )
    return partial_counts.groupBy("state", "word").agg(
        F.sum("count_all").alias("count")
    )


def _prune_contexts(
    tree: ContextTree, followers: DataFrame, min_divergence: float
) -> ContextStates:
    """Retain the contexts whose next-word distribution diverges from their parent's.

    The criterion is a leave-one-out estimate of the Kullback-Leibler divergence, weighted by the
    context's occurrence count. With a large vocabulary the plug-in estimate would accept any
    context, whereas this one is positive only if the context helps to predict unseen text.
    """
    count = col("count")
    state_stats = followers.groupBy("state").agg(F.count("*"), F.sum(count)).toArrow()
    state_ids, stored_distinct, stored_visits = (
        column.to_numpy() for column in state_stats.columns
    )
    n_singletons = tree.visits.copy()
    n_singletons[state_ids] -= stored_visits
    n_distinct = n_singletons.copy()
    n_distinct[state_ids] += stored_distinct

    leave_one_out_visits = np.maximum(tree.visits - 1, 1)
    columns = {
        "state": np.arange(len(tree)),
        "parent": tree.parents,
        "kinds": n_distinct,
    }
    columns |= {
        "others": leave_one_out_visits,
        "parent_others": leave_one_out_visits[tree.parents],
    }
    contexts = apply_join_hint(
        followers.sparkSession.createDataFrame(pa.table(columns)), len(tree)
    )
    parent_prob = (col("parent_count") - 1) / col("parent_others")
    likelihood_ratio = ((count - 2) / parent_prob + col("kinds")) / col("others")
    gains = checkpoint_to_parquet(
        followers.filter(col("state") != ROOT_STATE)
        .join(contexts, "state")
        .join(
            followers.toDF("parent", "word", "parent_count").hint("merge"),
            ["parent", "word"],
        )
        .filter(col("parent_count") > 1)
        .groupBy("state")
        .agg(F.sum(count * log(likelihood_ratio)).alias("gain"))
    ).toArrow()
    divergence = n_singletons * np.log(
        np.maximum(n_distinct - 1, 1) / leave_one_out_visits
    )
    divergence[gains["state"].to_numpy()] += gains["gain"].to_numpy()
    return ContextStates(
        tree,
        n_distinct,
        tree.with_ancestors(np.flatnonzero(divergence >= min_divergence)),
    )


def _tokenize_in_chunks(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    chunks = text_chunks(pa.table({"text": texts}).to_batches())
    tokens, offsets = zip(*(tokenize_texts(chunk["text"]) for chunk in chunks))
    return np.concatenate(tokens), lengths_to_offsets(
        np.concatenate([np.diff(chunk_offsets) for chunk_offsets in offsets])
    )


def _state_word_keys(followers: pa.Table) -> np.ndarray:
    return hash_state_word_pairs(
        followers["state"].to_numpy(), followers["word"].to_numpy()
    )


def _drop_local_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each chunk before the shuffle so heavily duplicated rows do not skew a block."""
    for chunk in text_chunks(batches):
        groups = pa.table(chunk).group_by(chunk.column_names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
