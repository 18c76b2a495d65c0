"""Pack documents into training sequences using best-fit bin packing followed by a swap-based local search.

Spark hash-partitions the pieces into shards of bounded size, and each shard is packed by one task. The least-filled
sequences of all shards are then unpacked and resharded until one shard remains, so sharding wastes almost no capacity.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from heapq import heappop, heappush
from itertools import chain, combinations
from math import ceil
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillscope.llm.arrays import lengths_to_bounds, parent_indices, ranges, to_binary
from tillscope.llm.tasks import Columns, map_groups, map_texts
from tillscope.llm.tokens import DocumentEncoder
from tillscope.llm.words import sanitize_text
from tillscope.sources.scratch import materialize, scratch_scope

# Target number of pieces per shard, each of which is packed by one task.
SHARD_PIECES = 20_000

# A shard carries at most 1 / _CARRYOVER_RATIO of its pieces over to the next round.
_CARRYOVER_RATIO = 16

# Maps the number of outgoing pieces to the allowed numbers of incoming ones: a move, or a 1:1, 1:2 or 2:1 swap.
_EXCHANGES = {0: (1,), 1: (1, 2), 2: (1,)}

# The lengths of the pieces in one sequence, in ascending order. Pieces of the same length are interchangeable.
Bin = tuple[int, ...]


def best_fit(lengths: list[int], capacity: int) -> list[Bin]:
    """Put each piece in turn into the fullest bin that has room for it."""
    bins, open_bins = [], []
    for length in lengths:
        position = bisect_left(open_bins, (length, 0))
        free_space, bin_index = (
            open_bins.pop(position)
            if position < len(open_bins)
            else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return [tuple(sorted(contents)) for contents in bins]


def _swap_subsets(contents: Bin) -> Iterator[Bin]:
    """Return the distinct subsets of one or two piece lengths in a bin."""
    counts = Counter(contents)
    equal_pairs = ((length, length) for length, count in counts.items() if count > 1)
    return chain(combinations(counts, 1), combinations(counts, 2), equal_pairs)


def _apply_swap(contents: Bin, outgoing: Bin, incoming: Bin) -> Bin:
    lengths = [*contents, *incoming]
    for length in outgoing:
        lengths.remove(length)
    return tuple(sorted(lengths))


class _SwapIndex:
    """Index of swap candidates from underfull bins, keyed by piece count and total length, least-filled bin first."""

    def __init__(self, bins: list[Bin], capacity: int) -> None:
        self.stock, self._capacity = Counter(), capacity
        self._offers = defaultdict(list)
        self._totals = {1: [], 2: []}
        for contents in bins:
            self.add(contents)

    def add(self, contents: Bin) -> None:
        self.stock[contents] += 1
        if self.stock[contents] == 1 and sum(contents) < self._capacity:
            for subset in _swap_subsets(contents):
                if (len(subset), sum(subset)) not in self._offers:
                    insort(self._totals[len(subset)], sum(subset))
                heappush(
                    self._offers[len(subset), sum(subset)],
                    (sum(contents), contents, subset),
                )

    def best_exchange(self, target: Bin) -> tuple[Bin, Bin, Bin] | None:
        """Return the swap that fills ``target`` most, as (outgoing pieces, donor bin, incoming pieces), or None.

        ``target`` must already be removed from ``stock``. The sum of squared fills increases if and only if the target
        ends up fuller than the donor was.
        """
        fill, best_swap, best_gain = sum(target), None, 0
        for outgoing in chain([()], _swap_subsets(target)):
            outgoing_total = sum(outgoing)
            for count in _EXCHANGES[len(outgoing)]:
                totals = self._totals[count]
                low, high = (
                    bisect_right(totals, outgoing_total + gain)
                    for gain in (best_gain, self._capacity - fill)
                )
                for incoming_total in reversed(totals[low:high]):
                    candidates = self._offers[count, incoming_total]
                    while candidates and not self.stock[candidates[0][1]]:
                        heappop(candidates)
                    if (
                        candidates
                        and candidates[0][0] < fill + incoming_total - outgoing_total
                    ):
                        best_swap, best_gain = (
                            outgoing,
                            *candidates[0][1:],
                        ), incoming_total - outgoing_total
                        break
        return best_swap


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap pieces between underfull bins while that increases the sum of squared fills, and drop emptied bins."""
    swap_index = _SwapIndex(bins, capacity)
    changed = True
    while changed:
        changed = False
        underfull = [
            contents
            for contents in swap_index.stock.elements()
            if 0 < sum(contents) < capacity
        ]
        processed = set()
        for target in sorted(underfull, key=sum, reverse=True):
            if not swap_index.stock[target] or target in processed:
                continue
            swap_index.stock[target] -= 1
            while swap := swap_index.best_exchange(target):
                outgoing, donor, incoming = swap
                swap_index.stock[donor] -= 1
                swap_index.add(_apply_swap(donor, incoming, outgoing))
                target = _apply_swap(target, outgoing, incoming)
                changed = True
            swap_index.add(target)
            processed.add(target)
    return [contents for contents in swap_index.stock.elements() if contents]


def pack_lengths(lengths: list[int], capacity: int) -> list[Bin]:
    """Pack with best-fit decreasing and local search. Retry in shuffled order if above the lower bound on bins."""
    bins = improve_packing(best_fit(sorted(lengths, reverse=True), capacity), capacity)
    if len(bins) == ceil(sum(lengths) / capacity):
        return bins
    return min(
        bins,
        improve_packing(
            best_fit(Random(0).sample(lengths, len(lengths)), capacity), capacity
        ),
        key=len,
    )


def _pack_shard(shard: pa.Table, capacity: int) -> Columns:
    shard = shard.sort_by([("length", "ascending"), ("ticket", "ascending")])
    bins = sorted(pack_lengths(shard["length"].to_pylist(), capacity), key=sum)
    lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    bounds = lengths_to_bounds(np.array(list(map(len, bins))))
    bin_indices = parent_indices(bounds)
    token_offsets = lengths_to_bounds(lengths)
    needs_repacking = (np.diff(token_offsets[bounds]) < capacity) & (
        bounds[1:] <= len(lengths) // _CARRYOVER_RATIO
    )
    length_order = np.argsort(lengths, kind="stable")
    return {name: shard[name] for name in ("row", "length", "ticket")} | {
        "sequence_id": (shard["shard"][0].as_py() << 32) + bin_indices[length_order],
        "offset": (token_offsets[:-1] - token_offsets[bounds[bin_indices]])[
            length_order
        ],
        "is_loose": needs_repacking[bin_indices][length_order],
    }


def chunk_documents(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int
) -> DataFrame:
    """Tokenize each full text and split it into pieces of ``capacity`` token ids, plus any remainder.

    Returns ``doc_id``, a 0-based ``piece``, ``start`` within the document, ``length`` and the binary ``ids``. Every row
    is a separate document, even if it is a duplicate or its id is null. A null or empty text encodes to just the end
    token. Other columns are ignored, and an empty table gives no pieces.
    """

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids, bounds = encoder(batch["text"])
        counts = -(-np.diff(bounds) // capacity)
        doc_indices = parent_indices(lengths_to_bounds(counts))
        piece_indices = ranges(0, counts)
        piece_bounds = np.append(
            bounds[doc_indices] + piece_indices * capacity, len(ids)
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": np.diff(piece_bounds),
            "ids": to_binary(ids, piece_bounds),
        }

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    return map_texts(
        texts,
        chunk_batch,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset``, heuristically minimizing the sequence count.

    Sequences are filled contiguously from offset 0, up to ``capacity``. Only ``length`` is read, and it must be from 1
    to ``capacity``. Other columns pass through, except that existing ``sequence_id`` and ``offset`` are replaced.
    Pieces of equal length, including duplicate rows, each get their own position. Empty input gives an empty result.
    """
    # Shard on a unique surrogate key (``ticket``), so duplicate rows or ids cannot cause skew.
    keyed_df = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"),
        when(col("length").between(1, capacity), col("length").cast("bigint"))
        .otherwise(raise_error(f"The length of a piece must be from 1 to {capacity}"))
        .alias("length"),
        monotonically_increasing_id().alias("ticket"),
    )
    with scratch_scope() as persist_result:
        pending_df, completed_dfs, first_shard = materialize(keyed_df, "pieces"), [], 0
        schema = StructType(
            [
                *pending_df.schema,
                *StructType.fromDDL(
                    "sequence_id bigint, offset bigint, is_loose boolean"
                ),
            ]
        )
        while True:
            n_shards = max(ceil(pending_df.count() / shard_pieces), 1)
            sharded_df = pending_df.withColumn(
                "shard",
                first_shard + pmod(xxhash64("ticket", lit(first_shard)), n_shards),
            )
            packed_df = map_groups(
                sharded_df, ["shard"], partial(_pack_shard, capacity=capacity), schema
            )
            if n_shards == 1:
                return persist_result(
                    reduce(DataFrame.union, completed_dfs, packed_df).select(
                        "row.*", "sequence_id", "offset"
                    ),
                    "packed",
                )
            packed_df = materialize(packed_df, "placed")
            completed_dfs.append(packed_df.filter("NOT is_loose"))
            pending_df, first_shard = (
                packed_df.filter("is_loose").select(pending_df.columns),
                first_shard + n_shards,
            )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``, with ``doc_ids``, ``offsets`` and concatenated ``ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
    )
