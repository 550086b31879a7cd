"""The stages of the corpus pipeline one after another. All texts and secrets are made up for the tests."""

import numpy as np
import pytest

import corpus_pipeline
from tripscope.llm import packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def documents(spark):
    rng = np.random.default_rng(2)
    names = ["river", "stone", "market", "evening", "of", "a", "walked", "slowly", "under", "bridges", "and", "light"]
    texts = [" ".join(rng.choice(names, 90)) + f" n{i}." for i in range(60)]
    texts[7] += " password: Xy1234567890"
    texts += [texts[3], texts[3], "too short", None, "a b c " * 40]
    return spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def test_each_stage_keeps_what_it_should(spark, documents):
    docs, kept = documents, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(kept["quality rules"]) == set(range(62))
    assert set(kept["near duplicates"]) in [set(range(60)) - {3} | {i} for i in (3, 60, 61)]
    assert set(kept["secrets"]) == set(kept["near duplicates"])
    assert kept["secrets"][7].endswith("[SECRET]") and "Xy1234567890" in kept["near duplicates"][7]
    assert set(kept["source mix"]) <= set(kept["secrets"])
    assert all(kept["secrets"][i] == t for i, t in kept["source mix"].items())
    pieces = packing.tokenized_pieces(docs, "$TOKENIZER_DIR/word_bpe_49k.json", end_id=2)
    packed = corpus_pipeline.sequences_packed(spark, docs, "")
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    assert packed.select(*pieces.columns).exceptAll(pieces).count() == 0 == pieces.exceptAll(packed.select(*pieces.columns)).count()
    ends = {}
    for row in sorted(packed.collect(), key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 4096


def test_stages_take_an_empty_table(spark, documents):
    docs = documents.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0
