"""Pack tokenized documents into training sequences with best-fit decreasing bin packing.

Only documents longer than the context window are split, into full windows and a remainder. Pieces are
hash-partitioned into shards of bounded size, and Spark sorts each shard by descending length. A task then streams
through the shard and assigns each piece to the fullest open window that fits it, found in logarithmic time with a
segment tree over the remaining capacities. Each shard is a representative sample of the length distribution, so
packing per shard is nearly as efficient as packing the whole corpus at once.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    shiftleft,
    struct,
    transform,
    when,
    xxhash64,
)

from rollbook.llm.corpus import doc_id, readable
from rollbook.llm.tasks import (
    binary_array,
    map_batches,
    map_chunks,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
)
from rollbook.llm.tokens import ID_TYPE, encoder_for
from rollbook.operators.skew import get_shuffle_partitions
from rollbook.workspace import row_bound, stage

CONTEXT_LENGTH = 2048

# A sequence id stores the index within its shard in this many low bits, and the shard number in the high bits.
_SHARD_SHIFT = 32
_ENCODED_BYTES = 4 << 20


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, window: int = CONTEXT_LENGTH, eos_id: int = 1
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split the token ids into full windows and a remainder.

    Returns one row per piece with `doc_id`, `start` (token offset in the document), `length`, `doc_tokens`, `ids`
    (little-endian uint32) and `copy` (zero-based index among consecutive input rows with the same id).

    Each row is treated as a separate document, even with a null or duplicate id, because source mixing duplicates
    rows on purpose. A null or empty text yields only `eos_id`, and long texts are not truncated. Other columns are
    ignored.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = encoder_for(tokenizer_json.value).encode(chunk["text"])
        doc_tokens = np.diff(offsets) + 1
        counts = -(-doc_tokens // window)
        rows = np.repeat(np.arange(len(chunk)), counts)
        starts = window * concat_ranges(np.zeros_like(counts), counts)
        lengths = np.minimum(doc_tokens[rows] - starts, window)
        copy_counts = np.diff(run_bounds(chunk["doc_id"].fill_null(0).to_numpy()))
        columns = {
            "doc_id": chunk["doc_id"].take(rows),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[rows],
            "ids": binary_array(
                np.insert(ids, offsets[1:], eos_id), lengths_to_offsets(lengths)
            ),
            "copy": concat_ranges(np.zeros_like(copy_counts), copy_counts)[rows],
        }
        return pa.record_batch(columns)

    schema = (
        "doc_id long, start long, length long, doc_tokens long, ids binary, copy long"
    )
    return map_chunks(
        docs.select(doc_id(), readable()), tokenize_chunk, schema, _ENCODED_BYTES
    )


class OpenWindows:
    """Tracks windows with spare capacity. Each segment tree node counts the windows in a range of capacities."""

    def __init__(self, window: int):
        self._window = window
        self._leaves = 1 << window.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fit window, opening one if none fits. Return the window index and offset."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"A piece of {length} ids does not fit a window of {self._window}"
            )
        if capacity := self._tightest(length):
            window_index = self._with_room[capacity].pop()
            self._count(capacity, -1)
        else:
            window_index, capacity = self.opened, self._window
            self.opened += 1
        if capacity > length:
            self._with_room[capacity - length].append(window_index)
            self._count(capacity - length, 1)
        return window_index, self._window - capacity

    def _count(self, capacity: int, delta: int) -> None:
        node = self._leaves + capacity
        while node:
            self._counts[node] += delta
            node >>= 1

    def _tightest(self, length: int) -> int | None:
        """Return the smallest remaining capacity of at least `length`, or None if no window fits.

        Walks up the tree until a subtree to the right is non-empty, then descends to its leftmost non-empty leaf.
        """
        counts, node = self._counts, self._leaves + length
        while not counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if counts[2 * node] else 2 * node + 1
        return node - self._leaves


def pack_pieces(
    pieces: DataFrame, window: int = CONTEXT_LENGTH, shard_pieces: int = 16_384
) -> DataFrame:
    """Add `sequence_id` and `offset` to the output of `tokenize_and_split`. Each sequence is contiguous from 0.

    Only `doc_id`, `start`, `copy` and `length` are required. Other columns are passed through, so drop `ids` first
    if you only need the layout. Existing `sequence_id` and `offset` columns are overwritten. Ties in length are
    broken by hash, and copies of a document usually land in different sequences. Empty input produces empty output.
    """
    pieces = stage(pieces.drop("sequence_id", "offset"))
    n_shards = max(math.ceil(row_bound(pieces) / shard_pieces), 1)
    piece_hash = xxhash64("doc_id", "start", "copy")
    sharded = pieces.select(
        "*",
        shiftleft(pmod(piece_hash, lit(n_shards)), _SHARD_SHIFT).alias("sequence_id"),
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_base_id = windows = None
        for batch in batches:
            base_ids = batch["sequence_id"].to_numpy()
            assignments = []
            for base_id, length in zip(
                base_ids.tolist(), batch["length"].to_numpy().tolist()
            ):
                if base_id != current_base_id:
                    current_base_id = base_id
                    windows = OpenWindows(window)
                assignments.append(windows.place(length))
            window_indices, offsets = np.array(assignments).T
            batch = batch.set_column(
                batch.num_columns - 1,
                "sequence_id",
                pa.array(base_ids + window_indices),
            )
            yield batch.append_column("offset", pa.array(offsets))

    partitioned = sharded.repartition(
        get_shuffle_partitions(pieces.sparkSession), "sequence_id"
    )
    partitioned = partitioned.sortWithinPartitions(
        "sequence_id", desc("length"), piece_hash
    )
    return map_batches(
        partitioned, pack_partition, f"{sharded.schema.toDDL()}, offset long"
    )


def assemble_sequences(
    packed: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate the `ids` of packed pieces into one row per sequence: `sequence_id`, `ids`, `n_tokens`, `pieces`.

    `ids` is padded to the window with `pad_id`, unless the token count is a power of two and can be batched as is.
    `pieces` lists each piece's `offset`, `doc_id`, `start` and `length` in order, for masking cross-document attention.
    """
    piece = struct("offset", "doc_id", "start", "length", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        array_sort(collect_list(piece)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        rpad(ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding).alias("ids"),
        "n_tokens",
        transform("pieces", lambda x: x.dropFields("ids")).alias("pieces"),
    )
