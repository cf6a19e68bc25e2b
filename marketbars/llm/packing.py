"""Packing of tokenized documents into sequences of fixed capacity.

Documents are cut only where they exceed the capacity. The pieces are then
placed best-fit, longest first: all pieces of one length form a run, each
sweep matches a run with the smallest gaps that hold it, ranks within the run
decide which piece gets which gap, the gaps shrink, and the next sweep follows.

Lengths are whole numbers up to the capacity, so runs and gaps are few however
many documents there are: sweeps work on their counts, while Spark ranks the
pieces in one range-partitioned order and places each by its rank.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.running_order import in_order, part_offsets
from marketbars.llm.text_arrays import Hasher, TextBlock, byte_set, text_blocks
from marketbars.session import shared_root
from marketbars.shipping import ship_by_value

END_OF_DOCUMENT = 0
SLOT_BITS = 21
POOLED_IDS = 1 << 23

# Byte kinds. The tokenizer always splits between an ASCII letter or digit and one
# of these punctuation marks; apostrophes and <|> can belong to longer tokens.
SPACE, PLAIN, MARK, OTHER = range(4)
KINDS = np.full(256, OTHER, np.uint8)
KINDS[byte_set(b"\x09\x0a\x0b\x0c\x0d\x20")] = SPACE
KINDS[byte_set(bytes(c for c in range(128) if chr(c).isalnum()))] = PLAIN
KINDS[byte_set(b".,;:!?#$%&*()\"/=")] = MARK


class WordTokens:
    """Token ids of texts, tokenizing each distinct word once while it is remembered.

    The memory is direct-mapped by word hash and bounded: a word takes the slot of
    an older one, and all is forgotten when the pool of ids is full.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.hasher = Hasher(lower=True)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(1 << SLOT_BITS, np.uint64)
        self.at = np.zeros(1 << SLOT_BITS, np.int64)
        self.length = np.zeros(1 << SLOT_BITS, np.int64)
        self.pool = np.zeros(POOLED_IDS, np.uint32)
        self.pool[0] = END_OF_DOCUMENT
        self.used = 1

    def ids(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block's texts, each text closed by id 0, and their offsets."""
        kind = KINDS[block.data]
        cut = np.ones(len(kind) + 1, bool)
        left, right = kind[:-1], kind[1:]
        cut[1:-1] = (left == SPACE) | (right == SPACE) | ((left | right) == (PLAIN | MARK)) & (left != OTHER) & (right != OTHER)
        cut[block.starts] = True
        edges = np.flatnonzero(cut)
        start, end = edges[:-1], edges[1:]
        solid = kind[start] != SPACE if len(start) else np.zeros(0, bool)
        start, end = start[solid], end[solid]
        words = self.hasher.spans(self.hasher.sums(block.data), start, end) | np.uint64(1)
        slot = (words >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        at, length = self.at[slot], self.length[slot]
        new = np.flatnonzero(self.known[slot] != words)
        if len(new):
            at[new], length[new] = self._tokenize(block.data, words[new], slot[new], start[new], end[new])
        of = np.searchsorted(start, block.starts)
        at, length = np.insert(at, of[1:], 0), np.insert(length, of[1:], 1)
        ends = np.cumsum(length)
        ids = self.pool[np.repeat(at - ends + length, length) + np.arange(ends[-1])]
        return ids, np.concatenate(([0], ends[of[1:] + np.arange(block.count)]))

    def _tokenize(self, data, words, slot, start, end) -> tuple[np.ndarray, np.ndarray]:
        _, first, which = np.unique(words, return_index=True, return_inverse=True)
        raw = data.tobytes()
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(start[first].tolist(), end[first].tolist())]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        length = np.fromiter(map(len, found), np.int64, len(found))
        total = int(length.sum())
        if self.used + total > len(self.pool):
            kept = self.pool[: self.used]
            self.forget()
            # Words of this block may still point into the old pool.
            self.pool = np.concatenate((kept, np.zeros(max(POOLED_IDS, total), np.uint32)))
            self.used = len(kept)
        at = self.used + np.cumsum(length) - length
        self.pool[self.used : self.used + total] = np.fromiter((i for ids in found for i in ids), np.uint32, total)
        self.used += total
        self.known[slot[first]], self.at[slot[first]], self.length[slot[first]] = words[first], at, length
        return at[which], length[which]


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: ``id_col``, piece, start, length and ids.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers. A
    document's ids end with id 0; a null text counts as empty and so has that one
    id. Documents longer than ``capacity`` are cut into pieces of that length, the
    last one shorter. ``tokenizer_path`` is read on the driver only. Repeated rows
    give repeated pieces.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        memory = docs.sparkSession.sparkContext.broadcast({"tokenizer": file.read()})
    inputs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    id_type = inputs.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # A Python worker keeps its copy of a broadcast value from task to task, and
        # with it the words it knows.
        kept = memory.value
        if "words" not in kept:
            kept["words"] = WordTokens(kept["tokenizer"])
        words = kept["words"]
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                ids, of = words.ids(block)
                n_pieces = -(-np.diff(of) // capacity)
                row = np.repeat(np.arange(block.count), n_pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
                begin = of[row] + piece * capacity
                length = np.minimum(of[row + 1] - begin, capacity)
                offsets = np.append(begin, of[-1]).astype(np.int32) * 4
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array(row + block.first)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(piece * capacity),
                    pa.array(length),
                    pa.Array.from_buffers(
                        pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))]
                    ),
                ], ["id", "piece", "start", "length", "ids"])

    pieces = inputs.mapInArrow(cut, f"id {id_type}, piece int, start long, length long, ids binary")
    return pieces.withColumnRenamed("id", id_col)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit places for ``counts[length]`` pieces of each length.

    Each row (length, first rank, end rank, first sequence, offset, per sequence)
    places the pieces of that length whose rank lies in the range: consecutive
    sequences take ``per sequence`` of them each, side by side from ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    plan = []
    sequences = 0

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, end = 0, counts[length]
        while rank < end:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, count = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
                taken = min(count, end - rank)
                plan.append((length, rank, rank + taken, first, capacity - gap, 1))
                leave(gap, first + taken, count - taken)
                leave(gap - length, first, taken)
                rank += taken
            else:
                each = capacity // length
                full, rest = divmod(end - rank, each)
                plan.append((length, rank, end, sequences, 0, each))
                leave(capacity - each * length, sequences, full)
                if rest:
                    leave(capacity - rest * length, sequences + full, 1)
                sequences += full + bool(rest)
                rank = end
    return plan


def pack(pieces: DataFrame, capacity: int, id_col: str = "doc_id") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, which fill each sequence without
    gaps from 0.

    ``pieces`` has ``id_col``, piece and length (1 to ``capacity``); other columns are
    carried along, so leave wide ones out. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    shared_root(spark)
    # Written once: sorting into ranges reads its input twice.
    placed = in_order(pieces.drop("sequence_id", "offset").checkpoint(), "length", id_col, "piece")
    counts = {row["length"]: row["count"] for row in placed.groupBy("length").count().collect()}
    before, shorter = {}, 0
    for length in sorted(counts):
        before[length] = shorter
        shorter += counts[length]
    plan = spark.createDataFrame(
        [(length, before[length] + first, before[length] + end, *rest)
         for length, first, end, *rest in plan_sequences(counts, capacity)],
        "length long, _from long, _to long, _first long, _offset long, _each long",
    )
    ranked = placed.join(F.broadcast(part_offsets(placed)), "_part").withColumn("_at", F.col("_rows_before") + F.col("_row"))
    within = F.col("_at") - F.col("_from")
    # The plan's size depends on the capacity, not on the number of pieces.
    fits = (ranked["length"] == plan["length"]) & (F.col("_at") >= F.col("_from")) & (F.col("_at") < F.col("_to"))
    return ranked.join(F.broadcast(plan), fits).select(
        *(ranked[name] for name in pieces.columns if name not in ("sequence_id", "offset")),
        (F.col("_first") + F.floor(within / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + within % F.col("_each") * ranked["length"]).alias("offset"),
    )


def token_sequences(pieces: DataFrame, placed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per sequence: ``sequence_id`` and its ``ids`` as one binary value.

    ``pieces`` comes from ``token_pieces`` and ``placed`` from ``pack``; pieces must be
    unique by ``id_col`` and piece. A sequence holds at most the capacity.
    """
    joined = placed.select(id_col, "piece", "sequence_id", "offset").join(pieces.select(id_col, "piece", "ids"), [id_col, "piece"])
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    whole = F.aggregate(parts, F.lit("").cast("binary"), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return joined.groupBy("sequence_id").agg(whole.alias("ids"))


ship_by_value(__name__)
