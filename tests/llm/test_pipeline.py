"""All stages of the corpus pipeline on odd rows."""

import os
import random
import struct

import pytest
from corpus import sentence

import corpus_pipeline
from marketbars.llm import queries
from marketbars.llm.pii import pseudonymise


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents: shouted ones are rated poor; some hold a benchmark item, copies
    or personal data; identifiers repeat or are null."""
    rng = random.Random(2)
    item = sentence(rng, 30)
    rows = [(i, sentence(rng, 60), "good") for i in range(60)]
    rows += [(100 + i, sentence(rng, 60).upper().replace(" ", "!! "), "poor") for i in range(40)]
    rows += [(None, f"{sentence(rng, 30)} {item} {sentence(rng, 30)}", "leak"), (5, f"{sentence(rng, 40)} {item}", "leak")]
    rows += [(None, sentence(rng, 60), "good"), (5, sentence(rng, 60), "good"), (200, rows[3][1], "copy"), (3, rows[3][1], "copy")]
    rows += [(300, f"{sentence(rng, 50)} write to vera.k@mail.example.org now", "private")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "doc_id long, text string, kind string, _row int, _quality int")
    docs.write.parquet(f"{folder}/documents.parquet")
    rated = [(key, int(kind == "good")) for key, _, kind in rows if kind in ("good", "poor") and key not in (None, 5)]
    spark.createDataFrame(rated, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows


def test_stages(spark, corpus, tmp_path):
    from tokenizers import Tokenizer

    folder, rows = corpus
    docs, kept = queries.read_table(spark, folder, "documents"), []
    columns = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, folder)
        docs.write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        if number < 4:
            assert docs.columns[: len(columns)] == columns
            kept.append(docs.collect())
    good = sorted(text for _, text, kind in rows if kind == "good")
    assert not any(row["kind"] == "poor" for row in kept[0]) and len(kept[0]) == len(rows) - 40
    assert sorted(row["text"] for row in kept[1]) == sorted({text for _, text, kind in rows if kind != "poor"})
    assert sorted(row["text"] for row in kept[2] if row["kind"] != "private") == good
    assert len(kept[3]) == len(good) + 1 and not any("vera.k@mail" in row["text"] for row in kept[3])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    wanted = [tokenizer.encode(row["text"], add_special_tokens=False).ids + [0] for row in kept[3]]
    placed = docs.collect()
    assert sorted(bytes(row["ids"]) for row in placed) == sorted(struct.pack(f"<{len(ids)}I", *ids) for ids in wanted)
    sequences = {}
    for row in sorted(placed, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == sequences.get(row["sequence_id"], 0) and row["length"] == len(row["ids"]) // 4
        sequences[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(sequences.values()) <= 2048 and len(sequences) == -(-sum(map(len, wanted)) // 2048)


def test_empty_tables(spark, tmp_path):
    for name, schema in (("documents", "doc_id long, text string, lang string"), ("labels", "doc_id long, quality int, toxic int"),
                         ("benchmark", "item_id int, text string")):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    for query in (queries.graded_documents, queries.document_languages, queries.pseudonymised_documents, queries.packed_sequences):
        assert query(spark, str(tmp_path)).isEmpty()


def test_addresses_in_other_scripts(spark):
    # Made-up addresses.
    texts = ["иван@пример.рф", "петров.иван@mail.ru", "Петров.Иван@mail.ru", "jürgen@straße.de", "李雷@例子.中国", "ab@cd.com"]
    out = [r[0] for r in pseudonymise(spark.createDataFrame([(t,) for t in texts], "text string"), "key").collect()]
    for old, new in zip(texts, out):
        assert len(old) == len(new) and old[old.rindex(".") :] == new[new.rindex(".") :]
        for before, after in zip(old.split("@"), new.split("@")):
            assert before.rsplit(".", 1)[0] != after.rsplit(".", 1)[0]
    assert out[1] == out[2].lower() and out[2][0].isupper()
