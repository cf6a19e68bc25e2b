"""Finds benchmark items inside documents by MinHash containment.

An item is the set of its five-word shingles. Of an item with n shingles, a
document that contains the share t can lack at most (1 - t) n; so it must hold
at least one of any floor((1 - t) n) + 1 of them. Items are partitioned by size,
each partition keeps that many smallest hashes of every item as its sketch, and
documents of any length are searched for sketch entries in one scan. No item
above the threshold is missed; candidates are verified by the exact share of
their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.text_arrays import PUNCTUATED, Hasher, TextBlock, lower_case, shingles, split_words, text_blocks
from marketbars.shipping import ship_by_value

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
SCAN_BYTES = 32_000_000
FILTER_BITS = 20


def text_shingles(block: TextBlock, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' five-word shingles and their offsets by text. Case and
    ASCII punctuation do not count; texts under five words have none."""
    data = lower_case(block.data)
    words = split_words(block._replace(data=data), PUNCTUATED)
    ids = hasher.spans(hasher.sums(data), words.start, words.end)
    return shingles(ids, words.of, SHINGLE_WORDS, short=False)


class ItemIndex:
    """Sketches and full shingle sets of a bounded number of items."""

    def __init__(self, texts: pa.Array, containment: float) -> None:
        hasher = Hasher()
        sets = []
        for block in text_blocks(texts):
            found, of = text_shingles(block, hasher)
            sets += [np.unique(found[a:b]) for a, b in zip(of[:-1], of[1:])]
        self.containment = containment
        self.size = np.array([len(s) for s in sets], np.int64)
        # Sizes from 2^k to 2^(k+1) - 1 form a partition with one sketch length.
        widest = 2 ** np.ceil(np.log2(np.maximum(self.size, 1) + 1)).astype(np.int64) - 1
        sketch = np.floor((1 - containment) * widest + 1e-9).astype(np.int64) + 1
        self.sketch = np.unique(np.concatenate([s[:k] for s, k in zip(sets, sketch)] or [np.zeros(0, np.uint64)]))
        item = np.repeat(np.arange(len(sets)), self.size)
        shingle = np.concatenate(sets or [np.zeros(0, np.uint64)])
        order = np.argsort(shingle, kind="stable")
        self.shingle, self.item = shingle[order], item[order]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.sketch >> np.uint64(64 - FILTER_BITS)] = True

    def candidates(self, found: np.ndarray, of: np.ndarray) -> np.ndarray:
        """Texts that hold a sketch entry."""
        at = np.flatnonzero(self.maybe[found >> np.uint64(64 - FILTER_BITS)])
        at = at[np.isin(found[at], self.sketch)]
        return np.unique(np.searchsorted(of, at, side="right") - 1)

    def contained(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items that a text's shingles contain, and how many shingles they share."""
        found = np.unique(found)
        first, last = np.searchsorted(self.shingle, found), np.searchsorted(self.shingle, found, side="right")
        count = last - first
        at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        shared = np.bincount(self.item[at], minlength=len(self.size))
        hit = np.flatnonzero((shared > 0) & (shared >= self.containment * self.size - 1e-9))
        return hit, shared[hit]


def find_items(
    docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """(``id_col``, ``item_col``, shared, containment) of every document that holds at
    least the share ``containment`` of an item's shingles.

    Items under five words, null and empty texts match nothing. Repeated rows on
    either side give repeated results; empty tables give none. The items are
    searched for in groups of at most about 32 MB of text, one scan each.
    """
    known = items.select(
        F.col(f"`{item_col}`").alias("item"), F.coalesce(F.col(f"`{item_text_col}`"), F.lit("")).alias("text")
    )
    total = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = total // SCAN_BYTES + 1
    group = F.pmod(F.xxhash64("item", "text"), F.lit(groups))
    found = [_scan(docs, known.where(group == number), containment, id_col, text_col) for number in range(groups)]
    return reduce(DataFrame.unionAll, found).withColumnsRenamed({"id": id_col, "item": item_col})


def without_items(
    docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, text_col: str = "text", item_text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that hold less than the share ``containment`` of every item's
    shingles, with all their columns. Each row is judged by its own text, so identifiers
    may repeat or be missing. Odd texts and large tables of items are treated as in
    ``find_items``."""
    known = items.select(F.coalesce(F.col(f"`{item_text_col}`"), F.lit("")).alias("text")).distinct()
    groups = (known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SCAN_BYTES + 1
    for number in range(groups):
        texts = known.where(F.pmod(F.xxhash64("text"), F.lit(groups)) == number).toArrow()["text"].combine_chunks()
        shared_texts = docs.sparkSession.sparkContext.broadcast(texts)

        def keep(batches: Iterator[pa.RecordBatch], shared_texts=shared_texts) -> Iterator[pa.RecordBatch]:
            index, hasher = ItemIndex(shared_texts.value, containment), Hasher()
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for block in text_blocks(batch.column(text_col)):
                    found, of = text_shingles(block, hasher)
                    for row in index.candidates(found, of):
                        clean[block.first + row] = not len(index.contained(found[of[row] : of[row + 1]])[0])
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def _scan(docs: DataFrame, items: DataFrame, containment: float, id_col: str, text_col: str) -> DataFrame:
    table = items.toArrow().combine_chunks()
    names = table["item"].combine_chunks()
    texts = table["text"].combine_chunks()
    shared_texts = docs.sparkSession.sparkContext.broadcast((names, texts))
    inputs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, texts = shared_texts.value
        index, hasher = ItemIndex(texts, containment), Hasher()
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                found, of = text_shingles(block, hasher)
                rows, hits, counts = [], [], []
                for row in index.candidates(found, of):
                    hit, shared = index.contained(found[of[row] : of[row + 1]])
                    rows.append(np.full(len(hit), row + block.first))
                    hits.append(hit)
                    counts.append(shared)
                if rows:
                    hit, shared = np.concatenate(hits), np.concatenate(counts)
                    yield pa.RecordBatch.from_arrays([
                        batch.column("id").take(pa.array(np.concatenate(rows))), names.take(pa.array(hit)),
                        pa.array(shared), pa.array(shared / index.size[hit]),
                    ], ["id", "item", "shared", "containment"])

    kinds = {name: frame.schema[name].dataType.simpleString() for frame, name in ((inputs, "id"), (items, "item"))}
    return inputs.mapInArrow(search, f"id {kinds['id']}, item {kinds['item']}, shared long, containment double")


ship_by_value(__name__)
