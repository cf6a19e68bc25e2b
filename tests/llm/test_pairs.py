"""Joins and passage removal against brute force."""

import random
import re

import numpy as np
import pytest
from corpus import documents, frame, sentence

from corpus_pipeline import keep_one_copy
from marketbars.llm import embedding_join
from marketbars.llm.components import connected_components
from marketbars.llm.decontamination import find_items
from marketbars.llm.embedding_join import near_vectors
from marketbars.llm.ngram_join import near_copies
from marketbars.llm.suffix_dedup import remove_repeats


def components_of(nodes, links):
    part = {node: node for node in nodes}

    def find(node):
        while part[node] != node:
            node = part[node]
        return node

    for a, b in links:
        a, b = find(a), find(b)
        part[max(a, b)] = min(a, b)
    return {node: find(node) for node in nodes}


def test_components_of_paths_and_cycles(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, 52), (52, 51), (51, 50), (7, 7), (60, 60)]
    found = connected_components(spark.createDataFrame(links * 2, "a long, b long")).collect()
    assert {row["node"]: row["root"] for row in found} == components_of([*range(31), 50, 51, 52], links[:-1])


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_near_copies(spark, words, percent):
    rows = documents()
    sets = {}
    for key, text in rows:
        split = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(split[i : i + words]) for i in range(len(split) - words + 1)}
        sets[key] = runs or ({tuple(split)} if split else set())
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    found = near_copies(frame(spark, rows), words, percent / 100).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == components_of(sets, links)
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {key: len(value) for key, value in sets.items()}


def test_variants_meet_through_a_stored_twice_original(spark):
    """Variants with one changed word each are linked to their original only, which has copies."""
    rng = random.Random(8)
    texts, family = [], []
    for original in range(12):
        words = sentence(rng, 100).split()
        variants = [" ".join(words[:at] + ["changed"] + words[at + 1 :]) for at in range(5, 95, 11)]
        texts += [" ".join(words)] * 3 + variants
        family += [original] * (3 + len(variants))
    found = near_copies(frame(spark, enumerate(texts)), 3, 0.9).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: family.index(own) for i, own in enumerate(family)}


def test_one_copy_stays_where_identifiers_repeat_or_are_null(spark):
    rng = random.Random(4)
    replayed, unnamed, mixed, alone = (sentence(rng, 60) for _ in range(4))
    rows = [(7, replayed)] * 3 + [(None, unnamed)] * 2 + [(None, mixed), (9, mixed), (8, mixed)] + [(7, alone), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    wanted = [(7, replayed), (None, unnamed), (8, mixed), (7, alone), (None, None), (None, "")]
    for given in (docs, docs.repartition(3)):
        kept = keep_one_copy(spark, given, "")
        assert kept.columns == docs.columns
        assert sorted(map(tuple, kept.collect()), key=str) == sorted(wanted, key=str)


def test_repeated_passages(spark):
    rows = [(key, text) for key, text in documents() if not text or len(text) < 5000]
    seen, wanted = set(), {}
    for key, text in rows:
        data = (text or "").encode()
        gone, own = [False] * len(data), set()
        for at in range(len(data) - 49):
            own.add(data[at : at + 50])
            if data[at : at + 50] in seen:
                gone[at : at + 50] = [True] * 50
        seen |= own
        spans = sum(now and not before for before, now in zip([False, *gone], gone))
        wanted[key] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    found = remove_repeats(frame(spark, rows)).collect()
    assert {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in found} == wanted


def test_repeats_where_identifiers_repeat_or_are_null(spark):
    rng = random.Random(3)
    first, second, third = (sentence(rng, 40) for _ in range(3))
    rows = [(1, first), (2, f"{second} {first}"), (2, third), (2, third), (None, first), (3, f"{third} end")]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = [(1, first), (2, second), (2, third), (2, third), (None, first), (3, " end")]
    assert sorted((str(r[0]), bytes(r[4]).decode().rstrip() if r[0] == 2 else bytes(r[4]).decode()) for r in found) == sorted((str(a), b) for a, b in kept)


def test_benchmark_items_inside_long_documents(spark):
    rows = documents()
    long_text = rows[-1][1].split()
    item = long_text[9000:9030]
    altered = item[:14] + ["other"] + item[15:]
    items = [(1, " ".join(item).upper()), (2, " ".join(altered)), (3, " ".join(item[:15] + ["x"] * 15)), (4, None), (5, "w1 w2")]
    found = find_items(frame(spark, rows), spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(rows[-1][0], 1), (rows[-1][0], 2)}


def test_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_join, "BLOCK_VECTORS", 16)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    vectors = [(i, (centres[i % 12] + rng.normal(0, 0.12, 8)).tolist(), i % 2) for i in range(150)]
    vectors += [(150, vectors[0][1], 0), (151, [2 * v for v in vectors[0][1]], 0), (152, vectors[0][1], None),
                (153, None, 0), (154, [0.0] * 8, 0), (155, [float("nan")] * 8, 0), (156, [None] * 8, 0)]
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label in vectors[:152]}
    label = {i: label for i, _, label in vectors}
    links = [(a, b) for a in usable for b in usable if a < b and label[a] == label[b] and usable[a] @ usable[b] >= 0.98]
    found = near_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int"), 0.98).collect()
    assert links
    assert {r["vec_id"]: r["component_id"] for r in found} == components_of(label, links)
    assert {r["vec_id"]: r["n_links"] for r in found} == {i: sum(i in link for link in links) for i in label}


def test_traversal_measures_few_pairs_of_clustered_vectors():
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.normal(size=(40, 32)), 25, axis=0) + rng.normal(0, 0.02, (1000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = embedding_join.CoverTree(vectors)
    rows, columns, measured = tree.near_leaves(tree, 0.2)
    compared = sum(len(tree.leaves[i]) * len(tree.leaves[j]) for i, j in zip(rows, columns))
    assert measured + compared < len(vectors) ** 2 / 10
    held = {(a, b) for i, j in zip(rows, columns) for a in tree.leaves[i] for b in tree.leaves[j]}
    assert held >= set(zip(*(at.tolist() for at in np.nonzero(vectors @ vectors.T >= 0.98))))


def test_large_labels_send_vectors_to_near_balls_only(spark, monkeypatch):
    """Four times the clusters give about four times the rows, not sixteen times."""
    monkeypatch.setattr(embedding_join, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(5)
    dealt_rows = []
    for clusters in (16, 64):
        centres = rng.normal(size=(clusters, 32))
        vectors = [(i, 1, (centres[i % clusters] + rng.normal(0, 0.01, 32)).tolist(), 1) for i in range(clusters * 20)]
        points = spark.createDataFrame(vectors, "first long, copies long, vector array<double>, label int")
        dealt, splits = embedding_join.deal_into_balls(points)
        assert sorted(r[0] for r in dealt.select("first").collect()) == list(range(len(vectors)))
        pairs = embedding_join.near_balls(points, splits, 0.2)
        dealt_rows.append(embedding_join.deal_to_tasks(dealt, pairs).count())
    assert dealt_rows[1] < 8 * dealt_rows[0]


def test_empty_tables(spark):
    docs = frame(spark, [])
    assert near_copies(docs, 5, 0.8).isEmpty()
    assert remove_repeats(docs).isEmpty()
    assert find_items(docs, spark.createDataFrame([], "item_id int, text string")).isEmpty()
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), 0.98).isEmpty()


def test_copies_link_through_rows_without_identifier(spark):
    """Two variants are linked only through an original whose identifier is null or repeated."""
    rng = random.Random(9)
    for name in (None, 7):
        words = sentence(rng, 100).split()
        variants = [" ".join(words[:at] + ["changed"] + words[at + 1 :]) for at in (20, 70)]
        rows = [(name, " ".join(words)), (name, sentence(rng, 50)), (name, sentence(rng, 50)), (11, variants[0]), (12, variants[1])]
        found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3, 0.93).collect()
        assert {r["component_id"] for r in found if r["doc_id"] in (11, 12)} == {11 if name is None else 7}
