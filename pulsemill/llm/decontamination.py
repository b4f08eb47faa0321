"""Detect benchmark items in a corpus, including copies with altered numbers, names or units.

Items and documents are converted to templates that replace those values with typed placeholders.
Template windows are joined on their hashes, and an overlap counts if its placeholders are filled
consistently. Windows of literal tokens go through the same join and count independently, so neither
capitalization nor an inconsistent slot can hide a copy. Everything runs as built-in expressions.
"""

from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    contains,
    explode,
    flatten,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from pulsemill.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    join_doc_results,
    exclude_by_keys,
)
from pulsemill.llm.templates import NAME, NUMBER, UNIT, with_normalized_forms, slot_text
from pulsemill.scratch import broadcast_if_small, checkpoint_to_parquet

_ALIGNMENT_COLUMNS = [*DOC_KEY, "item", "verbatim", "shift"]


@dataclass(frozen=True)
class OverlapConfig:
    """Minimum overlap for a document to match a benchmark item.

    Matching windows of ``window`` tokens must cover ``tokens`` tokens of the item, or all of a shorter
    one, at a single alignment. A template of fewer than ``shortest_template`` tokens would match
    almost anything, so an item that short must match verbatim, including its inner punctuation.
    """

    window: int = 8
    tokens: int = 13
    shortest_template: int = 5


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return every occurrence in ``docs`` of an item of ``benchmark`` (``item_id``, ``text``).

    Each row has the document key, the ``item_id``, whether the match is ``verbatim`` or by template,
    the ``shift`` from the item's tokens to the document's, the number of matching ``tokens``, and
    the number of ``changed_slots``. In a template, consecutive numbers or names form one token.
    Identical items are deduplicated, keeping the smallest id.

    Slots are consistent if values repeated in the item also repeat in the document, and distinct
    names stay distinct. Changed slots are limited to half the number of matching tokens; otherwise
    every numeric table would match every other.
    """
    non_null_items = benchmark.select("item_id", "text").dropna(subset="text")
    distinct_items = non_null_items.groupBy("text").agg(
        F.min("item_id").alias("item_id")
    )
    # Names cannot be detected in a single-case copy, so also build each item's uppercase template.
    case_variants = distinct_items.select(
        "item_id", posexplode(array("text", upper("text")))
    )
    forms = with_normalized_forms(case_variants.toDF("item_id", "casing", "text"))
    items = checkpoint_to_parquet(
        forms.withColumn("item", monotonically_increasing_id())
    )
    texts = select_keyed_texts(docs)
    return _verified(
        checkpoint_to_parquet(_find_alignments(texts, items, overlap)),
        texts,
        items,
        overlap,
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add ``contaminated``, the ids of ``leaked_items``, and whether any was ``reparameterised``.

    Null and empty texts are clean, items without a letter or digit match nothing, and an item with
    a null id flags the document but is not listed. Each row is evaluated on its full text, so ids
    may be null or duplicated.

    Texts are never truncated. Empty input gives empty output, and other columns are preserved unless
    an output column has the same name.
    """
    item_ids = sort_array(collect_set("item_id"))
    has_changes = F.max("changed_slots") > 0
    leaks = find_leaks(docs, benchmark, overlap)
    per_document = checkpoint_to_parquet(
        leaks.groupBy(DOC_KEY).agg(item_ids.alias("ids"), has_changes.alias("changed"))
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "contaminated": result.isNotNull(),
            "leaked_items": coalesce(result["ids"], array()),
            "reparameterised": coalesce(result["changed"], lit(False)),
        }

    return join_doc_results(docs, per_document, build_output_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows that ``flag_contaminated`` would not flag, unchanged."""
    return exclude_by_keys(docs, find_leaks(docs, benchmark, overlap))


def _match_form() -> Column:
    return when(col("verbatim"), col("literal")).otherwise(col("template"))


def _hash_windows(df: DataFrame) -> DataFrame:
    """Explode each row's form into a ``window`` hash of ``width`` tokens per start position ``at``."""
    last_start = size(_match_form()) - col("width")
    window_hash = xxhash64("verbatim", F.slice(_match_form(), col("at") + 1, "width"))
    exploded = df.withColumn(
        "at", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    return exploded.withColumn("window", window_hash)


def _find_alignments(
    texts: DataFrame, items: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Find each ``shift`` with enough matching windows, and the item positions (``places``) covered."""
    length = size(_match_form())
    verbatim = col("verbatim")
    is_searchable = when(verbatim, (col("casing") == 0) & (length > 0))
    forms = (
        items.withColumn("verbatim", explode(lit([True, False])))
        .filter(is_searchable.otherwise(length >= overlap.shortest_template))
        .withColumn("width", least(length, lit(overlap.window)))
        .withColumn("needed", least(length, lit(overlap.tokens)))
    )
    last = (col("at") + col("width") - 1).alias("last")
    item_windows = _hash_windows(forms).select(
        "window", "item", "needed", col("at").alias("first"), last
    )
    # Safe to collect: there are at most two (verbatim, width) pairs per window width.
    shapes = {
        (True, overlap.window),
        *forms.select(verbatim, "width").distinct().collect(),
    }
    stacked_shapes = stack(*map(lit, [len(shapes), *chain(*sorted(shapes))]))
    doc_windows = _hash_windows(
        with_normalized_forms(texts).select(
            "*", stacked_shapes.alias("verbatim", "width")
        )
    )
    return (
        doc_windows.join(broadcast_if_small(item_windows), "window")
        .withColumn("shift", col("at") - col("first"))
        .select(
            *_ALIGNMENT_COLUMNS,
            "needed",
            explode(sequence("first", "last")).alias("place"),
        )
        .groupBy(*_ALIGNMENT_COLUMNS, "needed")
        .agg(collect_set("place").alias("places"))
        .filter(size("places") >= col("needed"))
    )


def _verified(
    alignments: DataFrame, texts: DataFrame, items: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Keep the alignments that pass the phrase and slot consistency checks against the document."""

    def count_distinct(values: Column) -> Column:
        return size(array_distinct(values))

    is_short = size("tokens") < overlap.shortest_template
    # Trim to the span from the first letter or digit to the last.
    trimmed = regexp_extract("text", r"(?s)[\p{L}0-9](.*[\p{L}0-9])?", 0)
    phrase = when(is_short, _normalize_text(trimmed)).alias("phrase")
    item_columns = "item_id", "tokens", "starts", "template", phrase
    match_list = collect_list(
        struct(*item_columns, "verbatim", "shift", "places")
    ).alias("matches")
    matches = alignments.join(items, "item").groupBy(DOC_KEY).agg(match_list)
    candidate_docs = texts.join(
        broadcast_if_small(alignments.select(DOC_KEY)), DOC_KEY, "left_semi"
    )
    doc_columns = [col(name).alias(f"own_{name}") for name in ("tokens", "starts")]
    slots = col("slots")
    num_tokens = size("places")
    name_slots = F.filter(slots, lambda slot: slot["kind"] == NAME)
    num_changed = size(F.filter(slots, lambda slot: slot["given"] != slot["found"]))
    return (
        with_normalized_forms(candidate_docs.join(matches, DOC_KEY))
        .select(
            *DOC_KEY,
            "matches",
            *doc_columns,
            _normalize_text(col("text")).alias("squeezed"),
        )
        .select("*", inline("matches"))
        .filter(col("phrase").isNull() | contains("squeezed", "phrase"))
        .withColumn(
            "slots", when(~col("verbatim"), _extract_slots()).otherwise(array())
        )
        .filter(count_distinct(slots) == count_distinct(slots["given"]))
        .filter(count_distinct(name_slots) == count_distinct(name_slots["found"]))
        .filter(2 * num_changed <= num_tokens)
        .withColumns({"tokens": num_tokens, "changed_slots": num_changed})
        .select(*DOC_KEY, "item_id", "verbatim", "shift", "tokens", "changed_slots")
        .distinct()
    )


def _extract_slots() -> Column:
    """Return each matched placeholder's ``kind``, item value (``given``) and document value (``found``)."""

    def get_slots_at(position: Column) -> Column:
        def build_slot(item_value: Column, doc_value: Column) -> Column:
            return struct(
                kind.alias("kind"), item_value.alias("given"), doc_value.alias("found")
            )

        kind = col("template")[position]
        item_tokens = slot_text(position, "tokens", "starts")
        doc_tokens = slot_text(position + col("shift"), "own_tokens", "own_starts")
        # A multi-token slot at either end of the overlap may include words from outside it.
        is_interior = (position > array_min("places")) & (
            position < array_max("places")
        )
        return (
            when(~kind.isin(NUMBER, NAME, UNIT), array())
            .when(
                size(item_tokens) == size(doc_tokens),
                zip_with(item_tokens, doc_tokens, build_slot),
            )
            .when(
                is_interior,
                array(
                    build_slot(
                        array_join(item_tokens, " "), array_join(doc_tokens, " ")
                    )
                ),
            )
            .otherwise(array())
        )

    return flatten(transform("places", get_slots_at))


def _normalize_text(text: Column) -> Column:
    return upper(regexp_replace(text, r"[\s\p{Z}]+", ""))
