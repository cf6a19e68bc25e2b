"""Sharding, packing, pseudonyms and the text classifiers."""

import os
import random
import struct
import zlib
from pathlib import Path

import numpy as np
import pytest
from corpus import documents, frame, sentence

from marketbars.llm.language import fit_languages, with_language
from marketbars.llm.packing import pack, plan_sequences, token_pieces, token_sequences
from marketbars.llm.pii import pseudonymise
from marketbars.llm.quality import fit_ordinal, fit_quality, grade_chances, with_quality
from marketbars.llm.sharding import assign_shards, write_shards
from marketbars.llm.toxicity import fit_toxicity, with_toxicity

TOKENIZER = Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"


def test_shards_are_whole_balanced_and_gapless(spark, tmp_path):
    rows = [(key, text) for key, text in documents(count=300) if not text or len(text) < 5000]
    docs = frame(spark, rows)
    shards = assign_shards(docs, 7)
    placed = {r["doc_id"]: r for r in shards.collect()}
    assert {key: (r["size"], r["text_crc32"]) for key, r in placed.items()} == {
        key: (len((text or "").encode()) + 8, zlib.crc32((text or "").encode())) for key, text in rows
    }
    sizes, slots = [0] * 7, [[] for _ in range(7)]
    for r in placed.values():
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(own) == list(range(len(own))) for own in slots)
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in placed.values())
    write_shards(docs, shards, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows)
    assert assign_shards(frame(spark, []), 7).isEmpty()


def test_tokens_survive_packing(spark):
    from tokenizers import Tokenizer

    rows = documents() + [(900, "It's <|endoftext|> l'été, «non»…!! 3.14 É́x ...'s don't."), (901, "a\x1cb c")]
    pieces = token_pieces(frame(spark, rows), str(TOKENIZER), 256)
    placed = pack(pieces.drop("ids"), 256)
    whole = {r["sequence_id"]: bytes(r["ids"]) for r in token_sequences(pieces, placed).collect()}
    texts = {}
    for r in placed.orderBy("doc_id", "piece").collect():
        ids = whole[r["sequence_id"]][4 * r["offset"] : 4 * (r["offset"] + r["length"])]
        assert len(texts.get(r["doc_id"], b"")) == 4 * r["start"]
        texts[r["doc_id"]] = texts.get(r["doc_id"], b"") + ids
    tokenizer = Tokenizer.from_file(str(TOKENIZER))
    assert texts == {
        key: struct.pack(f"<{len(ids)}I", *ids) for key, text in rows
        for ids in [tokenizer.encode(text or "", add_special_tokens=False).ids + [0]]
    }
    total = sum(map(len, texts.values())) // 4
    assert sum(map(len, whole.values())) == 4 * total and len(whole) <= 1.03 * total / 256 + 1


def test_plan_fills_gaps_best_first():
    counts = {10: 2, 7: 1, 6: 3, 4: 2, 3: 1}
    places = {}
    for length, first, end, sequence, offset, each in plan_sequences(counts, 10):
        for rank in range(end - first):
            places.setdefault(sequence + rank // each, []).append((offset + rank % each * length, length))
    assert all(sum(length for _, length in own) <= 10 for own in places.values())
    assert sorted(length for own in places.values() for _, length in own) == [3, 4, 4, 6, 6, 6, 7, 10, 10]
    assert len(places) == 6


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data; the card and account numbers only pass their checks.
    texts = ["a 4111 1111 1111 1111 b", "4111111111111111", "4111-1111-1111-1112", "bob.7@mail.example.com, 300.1.1.1",
             "1984-02-29 29.02.1984 2023-02-31", "DE89370400440532013000", "10.1.2.3", "+1 (974) 555-3436\n+19745553436", None, "",
             "version 2.0", 'token = "2abc3ff2ca8fb1e4c565a0eb63815530a948bdde"']
    out = [r["text"] for r in pseudonymise(frame(spark, enumerate(texts)), "key").orderBy("doc_id").collect()]
    digits = ["".join(c for c in text or "" if c.isdigit()) for text in out]
    assert digits[0] == digits[1] != "4111111111111111"
    assert sum(int(d) if i % 2 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(digits[1])) % 10 == 0
    assert [out[i] for i in (2, 8, 9, 10)] == [texts[i] for i in (2, 8, 9, 10)]
    assert "bob.7@mail" not in out[3] and out[3].endswith(".com, 300.1.1.1")
    iso, dotted, invalid = out[4].split()
    assert iso != "1984-02-29" and dotted == ".".join(reversed(iso.split("-"))) and invalid == "2023-02-31"
    turned = "".join(str(int(c, 36)) for c in out[5][4:] + out[5][:4])
    assert out[5] != texts[5] and int(turned) % 97 == 1
    assert out[6] != texts[6] and all(0 <= int(octet) <= 255 for octet in out[6].split("."))
    first, second = digits[7][:11], digits[7][11:]
    assert first == second != "19745553436"
    assert all(len(a or "") == len(b or "") for i, (a, b) in enumerate(zip(out, texts)) if i != 6)
    assert texts[11][9:49] not in out[11]


def test_pseudonyms_do_not_depend_on_what_follows(spark):
    # Made-up personal data; the card and account numbers only pass their checks.
    values = ["+1 (743) 555-3824", "+17435553824", "743-555-3824", "(743) 555-3824", "+44 (0)20 7946 0958", "+33 1 23 45 67 89",
              "+49 30 1234567", "+43 664 123 45 67", "+86 138 0013 8000", "+354 555 1234", "BE68 5390 0754 7034", "BE68539007547034",
              "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947", "4111 1111 1111 1111", "3782 822463 10005", "123-45-6789",
              "1984-02-29", "10.1.2.3", "bob.7@mail.example.com", "2abc3ff2ca8fb1e4c565a0eb63815530a948bdde"]
    tails = ["", " 5 people", " 2024", " 120 EUR", " EUR", " A1", " OK THEN", ", 7", ". 12"]
    texts = [value + tail for value in values for tail in tails] + [f"{value} {value}" for value in values]
    out = [r["text"] for r in pseudonymise(frame(spark, enumerate(texts)), "key").orderBy("doc_id").collect()]
    alone = out[: len(values) * len(tails) : len(tails)]
    assert all(new != value for new, value in zip(alone, values))
    assert out == [new + tail for new in alone for tail in tails] + [f"{new} {new}" for new in alone]


def test_ordered_thresholds_recover_grades():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(1500, 6)).astype(np.float32)
    score = features @ np.array([2, -1, 1, 0, 0, 0])
    model = fit_ordinal(features[:1000], np.digitize(score[:1000], [-1.5, 0, 2]))
    expected = grade_chances(model, features[1000:]).sum(axis=1)
    assert (np.diff(model.thresholds) > 0).all()
    assert np.abs(expected - np.digitize(score[1000:], [-1.5, 0, 2])).mean() < 0.25


def labelled(spark, seed=3):
    """Made-up prose and shouted prose in two invented languages; some texts insult."""
    rng = random.Random(seed)
    rows = []
    for key in range(240):
        language = key % 2
        words = [f"{'ao' if language else 'ei'}{rng.choice('bdgk')}{'u' if language else 'i'}n{rng.choice('aeiou')}" for _ in range(60)]
        toxic, good = int(key % 5 == 0), int(key % 3 > 0)
        if toxic:
            words[10:10] = ["idiot" if language else f"grolm{rng.choice('aeiou')}x"]
        text = " ".join(words)
        rows.append((key, text if good else text.upper().replace(" ", "!! "), ("xx", "yy")[language], good, toxic))
    docs = spark.createDataFrame([(a, b, c) for a, b, c, _, _ in rows], "doc_id long, text string, lang string")
    return docs, spark.createDataFrame([(a, d, e) for a, _, _, d, e in rows], "doc_id long, quality int, toxic int"), rows


def test_classifiers_on_held_out_documents(spark):
    docs, labels, rows = labelled(spark)
    odd = spark.createDataFrame([(900, None, None), (901, "", None), (902, "12 !", None)], "doc_id long, text string, lang string")
    everything, known = docs.unionAll(odd), labels.where("doc_id < 160")
    graded = with_quality(everything, fit_quality(docs, known, "quality"), 1)
    named = with_language(graded, fit_languages(docs.where("doc_id < 160")))
    found = {r["doc_id"]: r for r in with_toxicity(named, fit_toxicity(docs, known)).collect()}
    held_out = [row for row in rows if row[0] >= 160]
    for key, _, language, good, toxic in held_out:
        assert (found[key]["quality"]["good_chance"] >= 0.5) == bool(good)
        assert found[key]["language"]["name"] == language
        assert (found[key]["toxicity"] >= 0.5) == bool(toxic)
    assert {found[key]["language"]["name"] for key in (900, 901, 902)} == {"und"}
    assert len(found) == len(rows) + 3


def test_no_ratings_is_an_error(spark):
    docs, labels, _ = labelled(spark)
    with pytest.raises(ValueError):
        fit_quality(docs, labels.where("false"), "quality")
