"""All stages of the corpus pipeline on odd rows. All texts are made up for these tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "which of the seven old bridges over the river was built before the great fire destroyed the town"


def _rows():
    rng = random.Random(5)
    english = "the of and to in is that it was for on are with as his they at be this from have or by one had not but".split()
    german = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er".split()
    say = lambda words, n=60: " ".join(rng.choices(words, k=n))
    rows = [(i, say(english if i % 2 else german), "en" if i % 2 else "de", "a", 1) for i in range(120)]
    copied = rows[7][1]
    rows += [(200, copied, "en", "b", None), (201, copied, None, None, 3), (7, copied, "en", "a", 1)]  # copies, and a repeated row
    rows += [(202, f"{say(english)} {ITEM} {say(english)}", "en", "b", 1)]
    rows += [(203, None, None, None, None), (204, "", "en", "a", 0), (205, "12 34 --", "en", "a", 8)]
    notice = "This notice stands in very many documents"
    rows += [(300 + i, f"{say(english)}\n{notice}", "en", "c", 1) for i in range(5)]
    return rows


@pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="TOKENIZER_DIR is not set")
def test_stages_keep_what_they_should(spark, tmp_path):
    spark.createDataFrame(_rows(), SCHEMA).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, after = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        after[name] = sorted((r["doc_id"], r["text"]) for r in docs.collect())
    ids = {name: [doc_id for doc_id, _ in rows] for name, rows in after.items()}
    clean = [*range(120), *range(300, 305)]
    assert ids["languages"] == sorted([*clean, 7, 200, 201, 202])
    assert sum("notice" in text for _, text in after["lines"]) == 1 and ids["lines"] == ids["languages"]
    # The copies 200 and 201 have lost their only line to document 7, so they are empty now, and equal.
    assert ids["near-duplicates"] == [*range(120), 200, 202, *range(300, 305)]
    clean = sorted([*clean, 200])
    assert ids["benchmark-leaks"] == clean

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(clean)
    tokens = {r["doc_id"]: r["doc_tokens"] for r in packed}
    assert sum(r["length"] for r in packed) == sum(tokens.values())


@pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="TOKENIZER_DIR is not set")
def test_empty_corpus_gives_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
