"""Cross-document substring deduplication using a compacted de Bruijn graph of the corpus.

Each k-mer (``k`` consecutive words) is an edge from the node for its first ``k - 1`` words to the node for its last.

1. ``repeat_sieve`` finds candidate spans whose edges may be duplicated. Each distinct span text is one *walk* through
   the graph, regardless of how many documents contain it.
2. Node visits are grouped by node to find *junctions*, where walks merge, branch, start or end.
3. Junctions are joined back to the visits to split each walk into nonbranching *paths*. A walk that traverses one
   edge of a path traverses all of them, so the path replaces its edges in the compacted graph.
4. Each path's words are read at its offsets and compared by SHA-256 to verify the matches found with shorter hashes
   in the previous steps. The first occurrence among identical paths is their *source*.
5. Adjacent paths with adjacent sources are merged into spans, which are removed from all later documents.
"""

from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    when,
)

from tillscope.llm.arrays import parent_indices, ranges, to_binary
from tillscope.llm.repeat_sieve import SHARD_TEXT_BYTES, find_candidate_spans
from tillscope.llm.tasks import Columns, map_texts, make_text_udf
from tillscope.llm.words import (
    Words,
    hash_ngrams,
    row_key,
    text_fingerprint,
    sanitize_text,
)
from tillscope.operators.salting import SaltedGroups
from tillscope.sources.scratch import materialize, release_shuffles, scratch_scope

WINDOW_WORDS = 13


def _listed(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column, returning the values and each value's row index."""
    return lists.flatten().to_numpy(), pc.list_parent_indices(lists).to_numpy()


def _extract_span_texts(batch: pa.RecordBatch, k: int) -> Columns:
    words = Words.split(batch["text"])
    (starts, rows), (ends, _) = _listed(batch["starts"]), _listed(batch["ends"])
    texts = list(words.phrases(words.bounds[rows] + starts, words.bounds[rows] + ends))
    return {name: batch[name].take(rows) for name in ("doc_id", "version")} | {
        "start": starts,
        "text": texts,
    }


def _extract_walk_nodes(walks: pa.RecordBatch, k: int) -> Columns:
    """Return each walk's nodes. ``turn`` hashes the incoming and outgoing edges, and is 0 at the walk's endpoints."""
    words = Words.split(walks["text"])
    hashes, (rows, starts) = words.hashes(), words.windows(k - 1)
    is_interior = (starts > words.bounds[rows]) & (starts + k <= words.bounds[rows + 1])
    edge_pair_hashes = np.zeros(len(starts), np.int64)
    edge_pair_hashes[is_interior] = hash_ngrams(hashes, k + 1).view(np.int64)[
        starts[is_interior] - 1
    ]
    nodes = hash_ngrams(hashes, k - 1).view(np.int64)[starts]
    return {
        "walk": walks["walk"].take(rows),
        "place": starts - words.bounds[rows],
        "node": nodes,
        "turn": edge_pair_hashes,
    }


def _find_junction_positions(walks: DataFrame, k: int) -> DataFrame:
    """Return the junction positions (``places``) for each ``walk`` that passes through a junction."""
    schema = "walk long, place int, node long, turn long"
    visits = map_texts(
        walks.select("walk", "text"), partial(_extract_walk_nodes, k=k), schema
    )
    nodes = SaltedGroups(visits, ["node"], ["walk"])
    junctions = nodes.summarise(
        (F.min("turn") != F.max("turn")).alias("branches")
    ).filter("branches")
    junctions = materialize(junctions, "junctions")
    release_shuffles(walks.sparkSession)
    return (
        nodes.join(junctions)
        .filter("turn != 0")
        .groupBy("walk")
        .agg(collect_list("place").alias("places"))
    )


def _extract_paths(walks: pa.RecordBatch, k: int) -> Columns:
    """Split each walk into paths at its junctions and compute a SHA-256 digest of each path's words."""
    words = Words.split(walks["text"])
    positions, rows = _listed(walks["places"])
    starts = np.sort(
        np.concatenate([words.bounds[:-1], words.bounds[rows] + positions])
    )
    rows = np.searchsorted(words.bounds, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts[1:], words.bounds[-1]) + k - 1, words.bounds[rows + 1]
    )
    return {
        name: walks[name].take(rows)
        for name in ("walk", "first_doc_id", "first_start", "last_doc_id")
    } | {
        "start": starts - words.bounds[rows],
        "end": ends - words.bounds[rows],
        "path": [sha256(phrase).digest() for phrase in words.phrases(starts, ends)],
    }


def _compact_walks(walks: DataFrame, k: int) -> DataFrame:
    """Return one row per occurrence of a ``path`` in a walk, with its ``start`` and ``end`` word offsets in the walk."""
    schema = "walk long, first_doc_id long, first_start long, last_doc_id long, start long, end long, path binary"
    return map_texts(
        walks.join(_find_junction_positions(walks, k), "walk", "left"),
        partial(_extract_paths, k=k),
        schema,
    )


def _spans_by_walk(paths: DataFrame, k: int) -> DataFrame:
    """For each ``walk``, collect the ``spans`` that any of its documents duplicates from an earlier document."""
    location = struct(
        col("first_doc_id").alias("doc_id"),
        (col("first_start") + col("start")).alias("at"),
    )
    with_source = SaltedGroups(paths, ["path"], ["walk"]).with_values(
        F.min(location).alias("source")
    )
    duplicates = with_source.filter("source.doc_id < last_doc_id").withColumn(
        "shift", col("source.at") - col("start")
    )

    # Gaps and islands: consecutive paths are preceded by the same number of edges that are not from their source.
    source_window = Window.partitionBy("walk", "source.doc_id", "shift").orderBy(
        "start"
    )
    island_id = col("end") - F.sum(col("end") - col("start") - (k - 1)).over(
        source_window
    )
    merged = (
        duplicates.repartition("walk")
        .withColumn("island", island_id)
        .groupBy("walk", col("source.doc_id").alias("source_doc_id"), "shift", "island")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("source.at").alias("source_start"),
        )
    )
    span = struct("start", "end", "source_doc_id", "source_start")
    return merged.groupBy("walk").agg(collect_list(span).alias("spans"))


def repeated_spans(
    docs: DataFrame, k: int = WINDOW_WORDS, shard_text_bytes: int = SHARD_TEXT_BYTES
) -> DataFrame:
    """Find spans of at least ``k`` words that also occur in a document with a smaller id. Spans may overlap.

    Returns ``doc_id``, the ``text_fingerprint`` as ``version``, the word offsets ``start`` and ``end``, and the first
    occurrence as ``source_doc_id`` and ``source_start``. See ``remove_repeats`` for edge cases.
    """
    if k < 2:
        raise ValueError("An edge needs at least two words")
    spark = docs.sparkSession
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"),
        text_fingerprint().alias("version"),
        sanitize_text().alias("text"),
    )
    with scratch_scope() as persist:
        candidates = materialize(
            find_candidate_spans(texts, k, shard_text_bytes), "suspects"
        )
        release_shuffles(spark)

        schema = "doc_id long, version long, start long, text string"
        span_texts = map_texts(
            texts.join(candidates, ["doc_id", "version"]),
            partial(_extract_span_texts, k=k),
            schema,
        )
        span_texts = materialize(
            span_texts.withColumn("digest", unhex(sha2("text", 256))), "stretches"
        )
        first_occurrence = F.min(struct("doc_id", "start"))
        walks = span_texts.groupBy("digest", "text").agg(
            first_occurrence["doc_id"].alias("first_doc_id"),
            first_occurrence["start"].alias("first_start"),
            F.max("doc_id").alias("last_doc_id"),
        )
        walks = materialize(
            walks.withColumn("walk", monotonically_increasing_id()), "walks"
        )
        release_shuffles(spark)

        spans = _spans_by_walk(materialize(_compact_walks(walks, k), "paths"), k).join(
            walks.select("walk", "digest"), "walk"
        )
        matched = SaltedGroups(span_texts.drop("text"), ["digest"], ["doc_id"]).look_up(
            spans, "inner"
        )
        duplicates = matched.withColumn("span", explode("spans")).filter(
            "span.source_doc_id < doc_id"
        )
        start, end = (
            (col("start") + col(f"span.{name}")).alias(name)
            for name in ("start", "end")
        )
        result = persist(
            duplicates.select(
                "doc_id",
                "version",
                start,
                end,
                "span.source_doc_id",
                "span.source_start",
            ),
            "spans",
        )
    release_shuffles(spark)
    return result


def _cut(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    words = Words.split(texts)
    n_words = len(words.starts)
    start_counts, end_counts = (
        np.bincount(words.bounds[rows] + offsets, minlength=n_words + 1)
        for offsets, rows in map(_listed, (starts, ends))
    )
    removed_words = np.flatnonzero(np.cumsum(start_counts - end_counts))
    text_ends = words.text_bounds[1:][parent_indices(words.bounds)[removed_words]]
    gap_ends = np.minimum(
        np.append(words.starts, len(words.data))[removed_words + 1], text_ends
    )
    removed_bytes = ranges(
        words.starts[removed_words], gap_ends - words.starts[removed_words]
    )
    deduped = to_binary(
        np.delete(words.data, removed_bytes),
        words.text_bounds - np.searchsorted(removed_bytes, words.text_bounds),
    )
    fields = [
        deduped.cast(pa.string()),
        np.diff(words.bounds),
        np.diff(np.searchsorted(removed_words, words.bounds)),
    ]
    return pa.StructArray.from_arrays(fields, ["text", "n_words", "n_removed"])


def remove_repeats(
    docs: DataFrame, k: int = WINDOW_WORDS, shard_text_bytes: int = SHARD_TEXT_BYTES
) -> DataFrame:
    """Remove every word covered by a ``k``-word sequence that also occurs in a document with a smaller id.

    Returns one row per input row: the struct ``row`` with all original columns regardless of their names, the
    deduplicated ``text``, the original word count ``n_words``, and ``n_removed``. Matching is exact and is evaluated
    against the original text. Each word is removed with its trailing whitespace; everything else is preserved.

    Texts are searched in full, regardless of length. A null text has zero words and stays null. Passages repeated only
    within a single document are kept. Rows that share an id, identical or not, are each deduplicated only against
    smaller ids. Rows with a null id are neither deduplicated nor used as a source. Empty input produces an empty result.
    """
    spans = collect_set(struct("start", "end")).alias("spans")
    doc_spans = (
        repeated_spans(docs, k, shard_text_bytes)
        .groupBy(struct("doc_id", "version").alias("key"))
        .agg(spans)
    )
    rows = docs.select(row_key(), struct("*").alias("row")).join(
        doc_spans, "key", "left"
    )
    remove_spans_udf = make_text_udf(
        _cut, "struct<text: string, n_words: bigint, n_removed: bigint>"
    )
    rows = rows.withColumn(
        "cut", remove_spans_udf(sanitize_text("row.text"), "spans.start", "spans.end")
    )
    text = when(col("row.text").isNotNull(), col("cut.text")).alias("text")
    return rows.select("row", text, "cut.n_words", "cut.n_removed")
