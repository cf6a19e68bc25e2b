"""Small made-up texts for the corpus operators, odd rows included."""

import random


def sentence(rng, words, vocabulary=4000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def documents(seed=5, count=60):
    """(doc_id, text): prose, exact and near copies, a shared passage, null, empty,
    very short and very long texts, and accents."""
    rng = random.Random(seed)
    texts = [sentence(rng, rng.randrange(30, 120)) for _ in range(count)]
    for at in range(0, count, 6):
        texts.append(texts[at])
        words = texts[at].split()
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    passage = sentence(rng, 20)
    texts += [f"{sentence(rng, 40)} {passage} {sentence(rng, 40)}" for _ in range(8)]
    texts += [None, "", " \n", "one", "One", "two words", "é" * 70, "é" * 70, sentence(rng, 20000)]
    return list(enumerate(texts))


def frame(spark, rows):
    """Rows as documents, with extra columns whose names operators use themselves."""
    return spark.createDataFrame(
        [(i, text, f"s{i % 3}", i) for i, text in rows], "doc_id long, text string, id string, size long"
    )
