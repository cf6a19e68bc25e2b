"""Ranked word search with MaxScore and bounds on pairs of terms.

An index holds documents in segments; each segment lists, term by term, the
documents with the term and how often they use it. A query ranks its terms and
knows, for each term, the most it adds to any document, and for neighbouring
terms, the most the two add together: one document seldom has the best of both,
so the joint bound is lower than the sum. Terms whose combined bound stays below
the score that the result needs can't bring a document in by themselves. Their
lists are not walked, only looked up for documents that other terms brought up,
and only while such a document can still reach the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.llm.text_arrays import Hasher, TextBlock, byte_set, split_words, text_blocks
from marketbars.session import scratch_path
from marketbars.shipping import ship_by_value

#: ASCII bytes that end a term; letters, digits and all other characters belong to one.
BETWEEN_TERMS = byte_set(bytes(c for c in range(128) if not chr(c).isalnum()))
SEGMENT_TERMS = 1 << 20
QUERY_BYTES = 4_000_000
WEIGHT_SCALE, IMPACT_SCALE = 1000, 1_000_000_000
SATURATION, LENGTH_PERCENT = 20, 50


def hashed_terms(block: TextBlock, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    """The terms of the block's texts in order, and their offsets by text."""
    words = split_words(block, BETWEEN_TERMS)
    return hasher.spans(hasher.sums(block.data), words.start, words.end), words.of


# -- index ---------------------------------------------------------------------------

class Segment(NamedTuple):
    """Documents with their number of terms, and postings sorted by term: those of
    ``terms[i]`` end at ``ends[i]``."""

    ids: pa.Array
    lengths: np.ndarray
    terms: np.ndarray
    ends: np.ndarray
    docs: np.ndarray
    counts: np.ndarray

    def postings(self, term: int) -> slice:
        return slice(self.ends[term - 1] if term else 0, self.ends[term])


BINARY = {"lengths": np.int32, "terms": np.uint64, "ends": np.int64, "docs": np.int32, "counts": np.int32}


def build_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Writes the index of ``docs`` as Parquet to ``path`` and returns it, one row per
    segment of about a million terms. Documents without a term are left out."""
    inputs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(lower=True)
        ids, lengths, postings, rows, size = [], [], [], 0, 0
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                terms, of = hashed_terms(block, hasher)
                length = np.diff(of)
                held = np.flatnonzero(length)
                number = np.repeat(np.arange(len(held)) + rows, length[held])
                ids.append(batch.column("id").take(pa.array(held + block.first)))
                lengths.append(length[held])
                postings.append(_counted(terms, number, np.ones(len(terms), np.int64)))
                rows, size = rows + len(held), size + len(terms)
                if size >= SEGMENT_TERMS:
                    yield _segment_row(ids, lengths, postings)
                    ids, lengths, postings, rows, size = [], [], [], 0, 0
        if rows:
            yield _segment_row(ids, lengths, postings)

    kind = inputs.schema["id"].dataType.simpleString()
    schema = f"ids array<{kind}>, " + ", ".join(f"{name} binary" for name in BINARY)
    inputs.mapInArrow(index, schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _counted(terms: np.ndarray, docs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Postings by term, then document, equal ones added up; ``docs`` ascends."""
    order = np.argsort(terms, kind="stable")
    terms, docs = terms[order], docs[order]
    first = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (docs[1:] != docs[:-1])][: len(terms)])
    return terms[first], docs[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _segment_row(ids: list, lengths: list, postings: list) -> pa.RecordBatch:
    terms, docs, counts = _counted(*(np.concatenate(parts) for parts in zip(*postings)))
    last = np.flatnonzero(np.r_[terms[1:] != terms[:-1], True])
    values = {"lengths": np.concatenate(lengths), "terms": terms[last], "ends": last + 1, "docs": docs, "counts": counts}
    members = pa.concat_arrays(ids)
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays(pa.array([0, len(members)], pa.int32()), members)]
        + [pa.array([values[name].astype(kind).tobytes()], pa.binary()) for name, kind in BINARY.items()],
        ["ids", *BINARY],
    )


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Segment]:
    for batch in batches:
        for row in range(batch.num_rows):
            ids = batch.column("ids")[row].values if "ids" in batch.schema.names else None
            yield Segment(ids, *(
                np.frombuffer(batch.column(name)[row].as_buffer(), kind) if name in batch.schema.names else None
                for name, kind in BINARY.items()
            ))


# -- search --------------------------------------------------------------------------

class Queries(NamedTuple):
    """Items as ranks in ``terms``, the sorted terms of all of them."""

    terms: np.ndarray
    items: list[np.ndarray]


class Corpus(NamedTuple):
    """Documents with a term, all their terms, and each query term's weight."""

    documents: int
    length: int
    weights: np.ndarray


class Bounds(NamedTuple):
    """Of one item: its terms, weakest first; the most that the first 0, 1, 2, ... of
    them add to one document; and a score that the result's last document reaches."""

    terms: np.ndarray
    most: np.ndarray
    floor: int


def parse_items(texts: pa.Array) -> Queries:
    hasher = Hasher(lower=True)
    found = []
    for block in text_blocks(texts):
        terms, of = hashed_terms(block, hasher)
        found += [np.unique(terms[a:b]) for a, b in zip(of[:-1], of[1:])]
    terms = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]))
    return Queries(terms, [np.searchsorted(terms, own) for own in found])


class Scorer:
    """What each query term adds to the documents of one segment."""

    def __init__(self, segment: Segment, terms: np.ndarray, corpus: Corpus) -> None:
        self.segment, self.corpus = segment, corpus
        at = np.searchsorted(segment.terms, terms)
        at[at == len(segment.terms)] = 0
        self.at = np.where(segment.terms[at] == terms, at, -1)
        length = (LENGTH_PERCENT * segment.lengths.astype(np.int64) * corpus.documents) // corpus.length
        self.damping = SATURATION * (100 - LENGTH_PERCENT + length)
        self.known: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def added(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The segment's documents with the term, and what it adds to each."""
        if term not in self.known:
            own = self.segment.postings(self.at[term]) if self.at[term] >= 0 else slice(0, 0)
            docs, counts = self.segment.docs[own], self.segment.counts[own].astype(np.int64)
            impact = IMPACT_SCALE * counts // (1000 * counts + self.damping[docs])
            self.known[term] = docs, self.corpus.weights[term] * impact
        return self.known[term]


def find(scorer: Scorer, item: Bounds, floor: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The segment's documents with a score of at least ``floor`` (1 or more), their
    scores, and how many postings were walked."""
    # Terms before this one can't reach the floor together.
    needed = int(np.searchsorted(item.most, floor)) - 1
    scores = np.zeros(len(scorer.segment.lengths), np.int64)
    walked = 0
    for term in item.terms[max(needed, 0) :]:
        docs, added = scorer.added(term)
        scores[docs] += added
        walked += len(docs)
    docs = np.flatnonzero(scores)
    for rank in range(needed - 1, -1, -1):
        docs = docs[scores[docs] + item.most[rank + 1] >= floor]
        if not len(docs):
            break
        own, added = scorer.added(item.terms[rank])
        if len(own):
            at = np.minimum(np.searchsorted(own, docs), len(own) - 1)
            scores[docs] += np.where(own[at] == docs, added[at], 0)
    docs = docs[scores[docs] >= floor]
    return docs, scores[docs], walked


def top_documents(
    index: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """(``item_col``, rank, ``id_col``, score) of each item's ``k`` best documents with a
    score above 0; equal scores by ascending identifier, null last.

    An item's terms count once. Items that repeat in both columns are searched for
    once; items without a term, null ones included, find nothing, and so does an
    empty index. Items are taken in groups of at most about 4 MB of text.
    """
    known = items.select(
        F.col(f"`{item_col}`").alias("item"), F.coalesce(F.col(f"`{item_text_col}`"), F.lit("")).alias("text")
    ).distinct()
    groups = (known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    group = F.pmod(F.xxhash64("item", "text"), F.lit(groups))
    found = [_search(index, known.where(group == number), k) for number in range(groups)]
    return reduce(DataFrame.unionAll, found).withColumnsRenamed({"item": item_col, "id": id_col})


def _search(index: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark = index.sparkSession
    table = items.orderBy("item", "text").toArrow().combine_chunks()
    queries = parse_items(table["text"].combine_chunks())
    shared = spark.sparkContext.broadcast(queries)
    corpus = _corpus(index, shared)
    bounds = spark.sparkContext.broadcast(_bounds(index, shared, corpus, k))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, pa.Table] = {}
        for segment in _segments(batches):
            scorer = Scorer(segment, shared.value.terms, corpus)
            for number, item in enumerate(bounds.value):
                held = best.get(number)
                floor = held["score"][k - 1].as_py() if held is not None and len(held) == k else item.floor
                docs, scores, _ = find(scorer, item, max(floor, item.floor, 1))
                if len(docs):
                    new = pa.table({"id": segment.ids.take(pa.array(docs)), "score": scores})
                    both = pa.concat_tables([held, new]) if held is not None else new
                    best[number] = both.sort_by([("score", "descending"), ("id", "ascending")]).slice(0, k).combine_chunks()
        for number, held in best.items():
            yield from held.add_column(0, "number", pa.array(np.full(len(held), number, np.int32))).to_batches()

    kind = index.schema["ids"].dataType.elementType.simpleString()
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = (
        index.mapInArrow(search, f"number int, id {kind}, score long")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    )
    names = spark.createDataFrame(
        [(number, name) for number, name in enumerate(table["item"].to_pylist())], f"number int, item {items.schema['item'].dataType.simpleString()}"
    )
    return ranked.join(F.broadcast(names), "number").select("item", "rank", "id", "score")


def _corpus(index: DataFrame, shared) -> Corpus:
    """Counts of documents and terms, and the query terms' weights: one row per
    partition and query term is added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value.terms
        held, documents, length = np.zeros(len(terms), np.int64), 0, 0
        for segment in _segments(batches):
            at = np.searchsorted(terms, segment.terms)
            at[at == len(terms)] = 0
            known = np.flatnonzero(terms[at] == segment.terms) if len(terms) else at[:0]
            held[at[known]] += np.diff(segment.ends, prepend=0)[known]
            documents += len(segment.lengths)
            length += int(segment.lengths.sum(dtype=np.int64))
        # Two rows after the last term hold the documents and their terms.
        values = np.r_[held, documents, length]
        some = np.flatnonzero(values)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(values[some])], ["term", "n"])

    parts = index.select("lengths", "terms", "ends").mapInArrow(count, "term long, n long")
    sums = dict(parts.groupBy("term").agg(F.sum("n")).collect())
    size = len(shared.value.terms)
    documents, length = sums.get(size, 0), sums.get(size + 1, 0)
    weights = [math.floor(WEIGHT_SCALE * math.log((2 * documents + 2) / (2 * sums.get(term, 0) + 1))) for term in range(size)]
    return Corpus(documents, length, np.array(weights, np.int64))


def _bounds(index: DataFrame, shared, corpus: Corpus, k: int) -> list[Bounds]:
    """Each item's bounds, from the largest contributions of its terms and of its pairs
    of neighbouring terms over all segments.

    Each partition also ranks its first segment in full: the ``k``-th best score of any
    one segment is one that ``k`` documents reach, so the item's result needs no lower
    one.
    """
    terms = shared.value.terms
    ranked = [own[np.lexsort((own, corpus.weights[own]))] for own in shared.value.items]
    # A term is the pair of itself with itself.
    links = [own[:-1] * len(terms) + own[1:] for own in ranked] + [np.arange(len(terms)) * (len(terms) + 1)]
    pairs = np.unique(np.concatenate(links).astype(np.int64))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        largest, floors = np.zeros(len(pairs), np.int64), None
        for segment in _segments(batches):
            scorer = Scorer(segment, terms, corpus)
            if floors is None:
                floors = np.array([kth_score(scorer, own, k) for own in ranked], np.int64)
            first, second = np.divmod(pairs, len(terms))
            here = np.flatnonzero((scorer.at[first] >= 0) & (scorer.at[second] >= 0))
            row, filled = np.zeros(len(segment.lengths), np.int64), -1
            for at in here:
                if first[at] != filled:
                    if filled >= 0:
                        row[scorer.added(filled)[0]] = 0
                    filled = first[at]
                    docs, added = scorer.added(filled)
                    row[docs] = added
                joint = scorer.added(second[at])[1]
                if first[at] != second[at]:
                    other = row[scorer.added(second[at])[0]]
                    joint = (joint + other)[other > 0]
                if len(joint):
                    largest[at] = max(largest[at], joint.max())
        # The items' floors follow after the pairs.
        values = np.r_[largest, floors] if floors is not None else largest
        some = np.flatnonzero(values)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(values[some])], ["pair", "largest"])

    largest = np.zeros(len(pairs) + len(ranked), np.int64)
    parts = index.drop("ids").mapInArrow(measure, "pair long, largest long")
    for pair, most in parts.groupBy("pair").agg(F.max("largest")).collect():
        largest[pair] = most
    out = []
    for own, floor in zip(ranked, largest[len(pairs) :]):
        alone = np.searchsorted(pairs, own * (len(terms) + 1))
        joint = np.searchsorted(pairs, own[:-1] * len(terms) + own[1:])
        out.append(Bounds(own, combined(largest[alone], largest[joint]), int(floor)))
    return out


def kth_score(scorer: Scorer, terms: np.ndarray, k: int) -> int:
    """The ``k``-th best score of the segment's documents, 0 if there are fewer."""
    scores = np.zeros(len(scorer.segment.lengths), np.int64)
    for term in terms:
        docs, added = scorer.added(term)
        scores[docs] += added
    return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else 0


def combined(alone: np.ndarray, joint: np.ndarray) -> np.ndarray:
    """The most that the first 0, 1, 2, ... terms add to a document: each term counts by
    itself or with its neighbour, whichever makes the sum smaller."""
    most = [0]
    for rank, own in enumerate(alone):
        single = most[-1] + own
        if rank:
            single = min(single, most[-2] + max(own, alone[rank - 1], joint[rank - 1]))
        most.append(single)
    return np.array(most, np.int64)


ship_by_value(__name__)
