"""All stages of the corpus pipeline on texts and a fake credential made up for this test."""

import random

import numpy as np

import corpus_pipeline
from tidemark.llm import bpe


def prose(seed, n=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randrange(2, 8))) for _ in range(n))


def test_training_documents_keep_text_and_ids_whatever_columns_came_along(spark, tmp_path):
    item = prose(100, 20)
    texts = {
        1: prose(1),
        2: prose(1),
        3: "too short",
        4: prose(4) + " password = hunter2hunter2",
        5: item,
        6: prose(6),
        7: None,
    }
    rows = [(i, t, "en", "host" if i != 6 else None, len(t or ""), "a", i, "b", "c") for i, t in texts.items()]
    names = "doc_id long, text string, lang string, source string, n_chars long"
    clash = "_id string, _row_key int, _dirty string, row string"
    spark.createDataFrame(rows, f"{names}, {clash}").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("x", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in f"{names}, {clash}".split(", ")]

    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {i: r.text for i, r in got.items()} == {1: texts[1], 4: prose(4) + " [removed]", 6: texts[6]}
    coder = bpe.load(bpe.vocabulary_path())
    for r in got.values():
        assert len(r.token_ids) == r.n_tokens > 0
        assert r.token_ids == coder.encode(r.text).tolist()
        decoded = coder.decode(np.asarray(r.token_ids)).decode()
        # The vocabulary marks where a word ends.
        assert decoded.replace(" ", "").replace("</w>", "") == r.text.replace(" ", "")
