"""Detect benchmark contamination in a corpus, even when an item's numbers, names and units have been changed.

Items and documents are tokenized into ``templates``, and their token windows (n-grams) are hash-joined. Windows that
are mostly placeholder slots are too common to be join keys, so only distinctive windows are used as seeds. Each hit is
then extended over the whole item: all windows shared by the item and the document at the same relative offset form an
alignment. An alignment is a match if it is long enough and its substitutions are consistent: a name or unit always maps
to the same replacement, and different names map to different replacements. Numbers are unconstrained, because repeated
numbers in a question are often coincidental.

Slots alone are not evidence of contamination, since any list of numbers matches any other. An item without literal
tokens therefore matches only verbatim, and a partial alignment must contain at least half a window of literal tokens.

A Bloom filter of the items' windows prunes nearly all non-matching corpus windows before the join.
"""

import logging
from collections.abc import Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    call_function,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    least,
    lit,
    min_by,
    sequence,
    shiftright,
    size,
    struct,
)

from tillscope.llm.arrays import lengths_to_bounds, to_lists
from tillscope.llm.tasks import Columns, map_texts
from tillscope.llm.templates import LITERAL, NAME, UNIT, Template, build_templates
from tillscope.llm.words import hash_ngrams, row_key, sanitize_text
from tillscope.operators.salting import SaltedGroups
from tillscope.sources.scratch import materialize, scratch_scope

logger = logging.getLogger(__name__)

WINDOW_TOKENS = 8

# Minimum number of item tokens an alignment must cover. Shorter items must be fully covered.
MIN_MATCHED_TOKENS = 13

# Shorter items, such as "What is 2 + 2?", are common within sentences. They match only verbatim, as whole lines.
MIN_ITEM_TOKENS = 5

# The Bloom filter is capped at 32 MB. A larger benchmark only passes more false positives to the join.
_FILTER_BITS_PER_WINDOW = 256
_MAX_FILTER_BITS = 2**28
_PROBE_SHIFTS = (0, 32)

_WINDOW_SCHEMA = (
    "key struct<doc_id: bigint, version: bigint>, has_slots boolean, n_tokens int, place int, length int, "
    "window bigint, literals array<int>, names array<bigint>, units array<bigint>"
)


def _probe_bloom_filter(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    indices = np.arange(len(hashes))
    for shift in _PROBE_SHIFTS:
        bit_indices = (hashes >> shift) & (64 * len(bloom_filter) - 1)
        is_set = (bloom_filter[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
        indices, hashes = indices[is_set], hashes[is_set]
    return indices


def _build_bloom_filter(windows_df: DataFrame, n_windows: int) -> np.ndarray:
    n_bits = min(
        2 ** (_FILTER_BITS_PER_WINDOW * max(n_windows, 1)).bit_length(),
        _MAX_FILTER_BITS,
    )
    probes = array(
        *(shiftright("window", shift).bitwiseAND(n_bits - 1) for shift in _PROBE_SHIFTS)
    )
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (col("probe") % 64).cast("int")
    )
    masks_df = (
        windows_df.select(explode(probes).alias("probe"))
        .groupBy(shiftright("probe", 6))
        .agg(bit_or(bit_mask))
    )
    indices, masks = masks_df.toArrow().columns
    bloom_filter = np.zeros(n_bits // 64, np.int64)
    bloom_filter[indices.to_numpy()] = masks.to_numpy()
    return bloom_filter


def _template_windows(
    template: Template, length: int, whole_lines: bool, bloom_filter: Broadcast | None
) -> tuple[np.ndarray, Columns]:
    hashes = hash_ngrams(template.symbols, length).view(np.int64)
    starts = (
        np.arange(len(hashes))
        if bloom_filter is None
        else _probe_bloom_filter(hashes, bloom_filter.value)
    )
    if whole_lines:
        starts = starts[
            np.isin(starts, template.line_bounds)
            & np.isin(starts + length, template.line_bounds)
        ]
    row_indices = np.searchsorted(template.bounds, starts, side="right") - 1
    is_within_text = starts + length <= template.bounds[row_indices + 1]
    starts = starts[is_within_text]
    row_indices = row_indices[is_within_text]
    token_indices = starts[:, None] + np.arange(length)
    kinds = template.kinds[token_indices]
    values = template.values[token_indices].view(np.int64)
    positions = token_indices - template.bounds[row_indices, None]
    return row_indices, {
        "n_tokens": np.diff(template.bounds)[row_indices],
        "place": starts - template.bounds[row_indices],
        "length": np.full(len(row_indices), length),
        "window": hashes[starts],
        "literals": to_lists(
            positions[kinds == LITERAL].astype(np.int32),
            lengths_to_bounds((kinds == LITERAL).sum(axis=1)),
        ),
        "names": to_lists(
            values[kinds == NAME], lengths_to_bounds((kinds == NAME).sum(axis=1))
        ),
        "units": to_lists(
            values[kinds == UNIT], lengths_to_bounds((kinds == UNIT).sum(axis=1))
        ),
    }


def _extract_windows(
    batch: pa.RecordBatch,
    shapes: Sequence[tuple[bool, int]],
    shortest: int,
    bloom_filter: Broadcast | None = None,
) -> Columns:
    """Extract each text's token windows. Each ``(has_slots, length)`` shape selects a template and a window size.

    Windows with fewer than ``shortest`` tokens must span whole lines.
    """
    tables = []
    templates = build_templates(batch["text"])
    for has_slots, length in shapes:
        row_indices, columns = _template_windows(
            templates[has_slots], length, length < shortest, bloom_filter
        )
        source_columns = {
            "key": batch["key"].take(row_indices),
            "has_slots": np.full(len(row_indices), has_slots),
        }
        tables.append(pa.table(source_columns | columns))
    windows = pa.concat_tables(tables)
    return {name: windows[name].combine_chunks() for name in windows.column_names}


def _build_benchmark_index(
    benchmark_df: DataFrame, shortest: int, window_tokens: int, min_tokens: int
) -> DataFrame:
    """Return all windows of each distinct item with an ``is_seed`` flag. A short item is a single window.

    Seeds are windows in which at least half of the tokens are literal. A span of ``min_tokens``, or an entire shorter
    item, may have too many slots to contain a seed. In that case the span itself is used as one.
    """
    items_df = benchmark_df.groupBy(sanitize_text().alias("text")).agg(
        F.min("item_id").alias("doc_id")
    )
    max_length = max(window_tokens, min_tokens)
    shapes = [
        *product([False], range(1, max_length + 1)),
        *product([True], range(shortest, max_length + 1)),
    ]
    windows_df = map_texts(
        items_df.select(row_key(), "text"),
        partial(_extract_windows, shapes=shapes, shortest=shortest),
        _WINDOW_SCHEMA,
    )
    length = col("length")
    n_literals = size("literals")
    is_window, is_span = (
        length == least("n_tokens", lit(limit)) for limit in (window_tokens, max_length)
    )
    index_df = windows_df.filter(
        is_window | (is_span & (2 * (length - n_literals) > window_tokens))
    )
    return index_df.withColumn(
        "is_seed", (2 * n_literals >= length) | (is_span & (n_literals > 0))
    )


def _join_items(df: DataFrame, items: DataFrame, join_keys: list[str]) -> DataFrame:
    """Join document rows to benchmark item rows, salting ``join_keys`` to spread skewed keys across tasks."""
    salted_groups = SaltedGroups(df, join_keys, ["key"])
    return salted_groups.join(
        salted_groups.summarise()
        .join(items.hint("shuffle_hash"), join_keys)
        .hint("shuffle_hash")
    )


def _aligned_windows(hits_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Join document windows to matching ``item`` windows at each offset (``distance``) where the texts share a seed."""
    join_keys = ["window", "has_slots", "length"]
    items_df = index_df.select(
        *join_keys, col("key").alias("item_key"), struct("*").alias("item")
    )
    seed_hits_df = _join_items(hits_df, items_df.filter("item.is_seed"), join_keys)
    offset = (col("place") - col("item.place")).alias("distance")
    seeds_df = materialize(
        seed_hits_df.select("key", "item_key", "has_slots", offset).distinct(), "seeds"
    )
    extended_df = _join_items(seeds_df, items_df, ["item_key", "has_slots"])
    expected_df = extended_df.withColumn("place", col("item.place") + col("distance"))
    return expected_df.join(hits_df.hint("shuffle_hash"), ["key", "place", *join_keys])


def _array_union_agg(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _slot_substitutions(slots_col: str) -> Column:
    """Aggregate: collect the distinct (item value, document value) pairs that occupy the same slot."""
    return _array_union_agg(
        arrays_zip(col(f"item.{slots_col}").alias("old"), col(slots_col).alias("new"))
    ).alias(slots_col)


def _all_distinct(array_col: str) -> Column:
    return size(array_distinct(array_col)) == size(array_col)


def benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_tokens: int = WINDOW_TOKENS,
    min_tokens: int = MIN_MATCHED_TOKENS,
) -> DataFrame:
    """Find all consistent alignments between documents and the items in ``benchmark_df`` (``item_id``, ``text``).

    Returns the document's ``row_key`` as ``key``, ``item_id``, ``matched_tokens``, ``coverage`` (the matched fraction
    of the item) and ``verbatim`` (whether the match was found without placeholders).

    Items shorter than ``MIN_ITEM_TOKENS`` match only verbatim, as whole lines or a whole text. Their count is logged.
    """
    shortest = min(MIN_ITEM_TOKENS, window_tokens)
    with scratch_scope() as persist_result:
        index_df = materialize(
            _build_benchmark_index(benchmark_df, shortest, window_tokens, min_tokens),
            "item-windows",
        )
        n_windows, n_short_items, shapes = index_df.agg(
            count("*"),
            count_if(col("length") < shortest),
            collect_set(struct("has_slots", "length")),
        ).first()
        level = logging.WARNING if n_short_items else logging.INFO
        logger.log(
            level,
            "%d short benchmark items are searched for only as whole lines or texts",
            n_short_items,
        )
        bloom_filter = docs_df.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(index_df, n_windows)
        )
        shapes = shapes or [(False, window_tokens)]
        extract_candidates = partial(
            _extract_windows,
            shapes=shapes,
            shortest=shortest,
            bloom_filter=bloom_filter,
        )
        hits_df = materialize(
            map_texts(
                docs_df.select(row_key(), sanitize_text().alias("text")),
                extract_candidates,
                _WINDOW_SCHEMA,
            ),
            "hits",
        )

        aligned_windows_df = _aligned_windows(hits_df, index_df)
        covered_positions = sequence(
            "item.place", col("item.place") + col("length") - 1
        )
        alignments_df = aligned_windows_df.groupBy(
            "key", "item_key", "has_slots", "item.n_tokens", "distance"
        ).agg(
            size(_array_union_agg(covered_positions)).alias("matched_tokens"),
            size(_array_union_agg(col("item.literals"))).alias("n_literals"),
            _slot_substitutions("names"),
            _slot_substitutions("units"),
        )

        meets_min_length = col("matched_tokens") >= least("n_tokens", lit(min_tokens))
        is_distinctive = (2 * col("n_literals") >= window_tokens) | (
            col("matched_tokens") == col("n_tokens")
        )
        is_consistent = (
            _all_distinct("names.old")
            & _all_distinct("names.new")
            & _all_distinct("units.old")
        )
        matches_df = alignments_df.filter(
            meets_min_length & is_distinctive & is_consistent
        ).select(
            "key",
            col("item_key.doc_id").alias("item_id"),
            "matched_tokens",
            (col("matched_tokens") / col("n_tokens")).alias("coverage"),
            (~col("has_slots")).alias("verbatim"),
        )
        return persist_result(matches_df, "matches")


def flag_contamination(docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the best ``benchmark_matches`` result for each ``docs_df`` row.

    The best match has the highest coverage; ties prefer a verbatim match, then the smaller ``item_id``. Case,
    punctuation and whitespace are ignored, and texts are never truncated. Null and empty texts on either side never
    match. Duplicate rows and rows with duplicate or null IDs are each evaluated on their own text. Items with the same
    text are deduplicated to the smallest ``item_id``. Other columns are ignored, and either table may be empty.
    """
    match = struct("item_id", "matched_tokens", "coverage", "verbatim")
    sort_key = struct(-col("coverage"), ~col("verbatim"), "item_id", "matched_tokens")
    best_matches_df = (
        benchmark_matches(docs_df, benchmark_df)
        .groupBy("key")
        .agg(min_by(match, sort_key).alias("match"))
    )
    joined_df = docs_df.select(row_key()).join(best_matches_df, "key", "left")
    return joined_df.select(
        "key.doc_id", col("match").isNotNull().alias("contaminated"), "match.*"
    )


def drop_contaminated(docs_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, preserving all input columns regardless of name."""
    keyed_df = docs_df.select(row_key(), struct("*").alias("row"))
    return keyed_df.join(
        benchmark_matches(docs_df, benchmark_df), "key", "anti"
    ).select("row.*")
