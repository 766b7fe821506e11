"""Made-up documents for tests: nulls, empty and very long texts, repeated rows and clashing column names."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, size string"


def odd_documents(spark, count=120, seed=3):
    rng = random.Random(seed)
    texts = [" ".join(f"Word{rng.randrange(50)}," for _ in range(rng.randrange(1, 60))) for _ in range(count)]
    texts += ["", None, "  \n\t", "a b", "ab", "a  b\n", "ü É\x0bß", "\x1cx y", "long " * 30_000, "it's <|endoftext|> 12 ΣΑΣ İx"] + texts[:10]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["s1", "s1", "s2", "é", None]), None if t is None else len(t), 9, "x") for i, t in enumerate(texts)]
    rows += [rows[0], rows[0], (None, "no id", None, None, 5, 9, "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
