"""Mixing, centroid clustering and word search against brute force."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from corpus import documents, sentence

from marketbars.llm import lexical_search
from marketbars.llm.centroids import cluster_vectors, nearest, walsh
from marketbars.llm.lexical_search import build_index, top_documents
from marketbars.llm.mixing import mix_sources, mixed_documents

WORD = r"[^\x20\x09-\x0D]+"


def targets_of(sizes, weights=(1, 2, 3), most=3):
    """Words of each source, shared out again until no source is above its limit."""
    order = sorted(sizes, key=lambda name: (name is None, (name or "").encode()))
    weight = {name: weights[at % len(weights)] for at, name in enumerate(order)}
    target, total = {}, sum(sizes.values())
    while True:
        free = [name for name in order if name not in target]
        level = (total - sum(target.values())) / sum(weight[name] for name in free)
        above = [name for name in free if weight[name] * level > most * sizes[name]]
        if not above:
            return target | {name: weight[name] * level for name in free}
        target |= {name: most * sizes[name] for name in above}


def sourced(count=1500):
    rng = random.Random(6)
    rows = [(i, sentence(rng, rng.choice((3, 20, 60, 300))), rng.choice(("a", "a", "a", "b", "c", "é", None))) for i in range(count)]
    rows += [(7, "twice here", "b")] * 3 + [(None, "no name", "b"), (9001, None, "a"), (9002, " \n", "small"), (9003, "one", "tiny"),
             (9004, sentence(rng, 20000), "c")]
    return rows


def test_mix_meets_targets(spark):
    rows = sourced()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as size", "2 as id", "3 as at")
    found = sorted(map(tuple, mix_sources(docs).collect()), key=str)
    assert found == sorted(map(tuple, mix_sources(docs.repartition(5)).collect()), key=str)
    size = Counter()
    for _, text, source in rows:
        size[source] += len(re.findall(WORD, text or ""))
    wanted = targets_of(size)
    source_of = {key: source for key, _, source in rows if key != 7} | {None: "b"}
    taken, parts = Counter(), Counter()
    assert Counter((r[0], r[1]) for r in found) == Counter((key, len(re.findall(WORD, text or ""))) for key, text, _ in rows)
    for key, own, source_size, target, words in found:
        assert 0 <= words <= 3 * own
        if key == 7:
            source = "b" if own == 2 else rows[7][2]
        else:
            source = source_of[key]
        assert source_size == size[source] and math.isclose(target, wanted[source])
        taken[source] += words
        parts[source] += own > 0 and words % own > 0
    assert all(abs(taken[source] - wanted[source]) <= 1 for source in size)
    assert max(parts.values()) <= 1
    assert mix_sources(docs.where("false")).isEmpty()


def test_mix_is_fair_and_can_be_written_out(spark):
    rows = [(i, " ".join(f"d{i}w{j}" for j in range(i % 7 + 1)), "ab"[i % 2]) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    draws = [{r["doc_id"]: r["taken"] / r["size"] for r in mix_sources(docs, seed=seed).collect()} for seed in range(12)]
    mean = {source: np.mean([[draw[i] for draw in draws] for i, _, own in rows if own == source], axis=1) for source in "ab"}
    for source in "ab":
        assert np.ptp(mean[source]) < 1 and {max(draw[i] for draw in draws) for i, _, own in rows if own == source} != {0.0}
    mix = mix_sources(docs)
    words = Counter()
    for row in mixed_documents(docs, mix).collect():
        assert rows[row["doc_id"]][1].startswith(row["text"].rstrip())
        words[row["doc_id"]] += len(row["text"].split())
    assert words == Counter({r["doc_id"]: r["taken"] for r in mix.collect() if r["taken"]})


def test_transform_and_elimination():
    rng = np.random.default_rng(0)
    centres = rng.integers(-256, 256, (40, 64))
    points = np.concatenate([centres[rng.integers(0, 40, 500)] + rng.integers(-30, 30, (500, 64)), np.zeros((1, 64), int)])
    assert (np.square(walsh(points)).sum(axis=1) == 64 * np.square(points).sum(axis=1)).all()
    cluster, distance, looked_at = nearest(walsh(points), walsh(centres))
    every = np.square(points[:, None] - centres[None]).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert looked_at < every.size * 64 / 4
    tied = np.repeat(centres[:1], 3, axis=0)
    assert (nearest(walsh(points), walsh(tied))[0] == 0).all()


def test_clusters(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 64))
    vectors = [(i, (centres[i % 5] + rng.normal(0, 0.3, 64)).astype(np.float32).tolist()) for i in range(200)]
    odd = [(900, None), (901, [1.0] * 63), (902, [float("nan")] * 64), (903, [None] * 64), (904, [float("inf")] * 64), (905, [])]
    same = [(300 + i, vectors[0][1]) for i in range(6)]
    table = spark.createDataFrame(vectors + odd + same, "vec_id long, embedding array<float>").selectExpr("*", "1 as id", "2 as cluster", "3 as vector")
    points = {i: np.floor(256 * np.array(v, np.float32).astype(np.float64)).astype(int) for i, v in vectors + same}
    order = sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    means = [points[i].tolist() for i in order[:9]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(p.tolist(), m)), at) for at, m in enumerate(means)) for i, p in points.items()}

    for _ in range(3):
        own = assign()
        for at in range(9):
            members = [points[i] for i in points if own[i][1] == at]
            means[at] = [int(total) // len(members) for total in np.sum(members, axis=0)] if members else means[at]
    own, inertia = assign(), Counter()
    for distance, at in own.values():
        inertia[at] += distance
    digest = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in means]
    found = cluster_vectors(table, clusters=9, rounds=3).collect()
    assert {tuple(r) for r in found} == {(i, at, d, inertia[at], sum(inertia.values()), digest[at]) for i, (d, at) in own.items()}
    assert len(found) == len(points)
    assert cluster_vectors(table.where("vec_id > 899")).isEmpty()
    with pytest.raises(Exception, match="or more"):
        cluster_vectors(spark.createDataFrame([(1, [1e9] * 64)], "vec_id long, embedding array<double>")).collect()


def ranked(rows, items, k):
    """Every document scored for every item by the stated formula."""
    split = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    counts = [(key, Counter(split.findall(lower(text)))) for key, text in rows]
    counts = [(key, own) for key, own in counts if own]
    n, length = len(counts), sum(own.total() for _, own in counts)
    df = Counter(term for _, own in counts for term in own)
    out = set()
    for item, text in items:
        scores = []
        for key, own in counts:
            m = 100 - 50 + (50 * own.total() * n) // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1))) * ((1000000000 * own[term]) // (1000 * own[term] + 20 * m))
                for term in set(split.findall(lower(text))) if own[term]
            )
            scores += [(-score, key is None, key)] if score > 0 else []
        out |= {(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_search_ranks_like_a_full_scan(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    rows = documents() + [(1000 + i, sentence(rng, rng.randrange(5, 80), 60)) for i in range(300)]
    rows += [(2000 + i, "Tied, w1-w2 éa") for i in range(30)] + [(None, "tied w3")]
    items = [(i, sentence(rng, 12, 60)) for i in range(20)] + [(50, "TIED w2 w2!"), (51, None), (52, " ?"), (53, rows[3][1]), (54, "unheard of"), (None, "éa")]
    table = spark.createDataFrame(items + items[:2], "item_id int, text string").selectExpr("*", "1 as item", "2 as rank")
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as ids")
    for size in (500, 1 << 20):
        monkeypatch.setattr(lexical_search, "SEGMENT_TERMS", size)
        index = build_index(docs.repartition(3), str(tmp_path / f"index-{size}"))
        found = top_documents(index, table, k=10).collect()
        assert {tuple(r) for r in found} == ranked(rows, items, 10)
        assert len(found) == len(ranked(rows, items, 10))
    nothing = build_index(docs.where("false"), str(tmp_path / "empty"))
    assert top_documents(nothing, table).isEmpty() and top_documents(index, table.where("false")).isEmpty()


def test_pair_bounds_save_postings(spark, tmp_path):
    """Two frequent terms that never meet in one document can't reach the result together."""
    rows = [(i, f"common{i % 2} " * 9 + f"w{i % 50}") for i in range(2000)] + [(5000 + i, "rare common0 common1 w1") for i in range(20)]
    index = build_index(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), str(tmp_path / "index"))
    segment = next(lexical_search._segments(index.toArrow().to_batches()))
    queries = lexical_search.parse_items(spark.createDataFrame([("rare common0 common1",)], "t string").toArrow()["t"].combine_chunks())
    shared = type("Shared", (), {"value": queries})
    corpus = lexical_search._corpus(index, shared)
    bounds = lexical_search._bounds(index, shared, corpus, 10)[0]
    scorer = lexical_search.Scorer(segment, queries.terms, corpus)
    alone = np.array([scorer.added(term)[1].max() for term in bounds.terms])
    apart = bounds._replace(most=np.r_[0, np.cumsum(alone)])
    assert bounds.most[2] < apart.most[2]
    floor = int(bounds.most[2]) + 1
    with_pairs, without = (lexical_search.find(scorer, own, floor) for own in (bounds, apart))
    assert with_pairs[0].tolist() == without[0].tolist() and with_pairs[2] < without[2]
