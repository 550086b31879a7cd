"""Aligned tokenizers against whole texts encoded one by one. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from tripscope.llm import alignment

FIRST, SECOND = "$TOKENIZER_DIR/byte_bpe_50k.json", "$TOKENIZER_DIR/piece_bpe_32k.model"


def texts():
    rng = random.Random(4)
    yield from (None, "", " ", "\n", "one", "one two\nthree", "a  b", " a", "a ", "a\n\nb", "a \nb", "a\n b", "tab\there", "x\x00y", "x\xa0 y \xa0z")
    yield from ("İstanbul ΑΣ é, ñ. <|endoftext|> 中文 x </s> <0x41> y\x0bz", "it's the wolves' den\n'tis they'll's", "under▁score ▁ here", "é ﬁ Å")
    yield from ("a" * 3000, "🙂🙂 👩‍👩‍👧 ok", "1234567 12.5%\n####!!")
    letters = "abcdefg hijkl  mno\npqrst '.,-_#&*019éüß中\xa0\t"
    for _ in range(300):
        yield "".join(rng.choice(letters if rng.random() < 0.6 else "the and of ") for _ in range(rng.randint(1, 60)))


def plain(text, a, b, decode):
    """Groups of (ids of A, ids of B), or nothing."""
    if not text:
        return []
    first = [(i, decode(a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    second = []
    for i in b.encode(text):
        piece = b.id_to_piece(i)
        second.append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
    if not b"".join(x for _, x in first) == b"".join(x for _, x in second) == (" " + text).encode():
        return []

    def ends(tokens):
        at = 0
        for i, x in tokens:
            at += len(x)
            yield at, i

    cuts = sorted({e for e, _ in ends(first)} & {e for e, _ in ends(second)})
    return [
        tuple([i for e, i in ends(x) if low < e <= high] for x in (first, second))
        for low, high in zip([0, *cuts], cuts, strict=False)
    ]


def test_documents_against_whole_texts(spark):
    a = Tokenizer.from_file(os.path.expandvars(FIRST))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.expandvars(SECOND))
    letters = alignment._byte_level()
    assert all(ByteLevel().decode([c]) == chr(b) for c, b in letters.items() if b < 128) and len(set(letters.values())) == 256
    rows = [(i, t, "x", "x") for i, t in enumerate(texts())]
    rows += [(1000 + i, "one two\nthree", None, None) for i in range(40)] + [(None, "one", None, None), (4, "one", "x", "x")]
    groups = [plain(r[1], a, b, lambda x: bytes(letters[c] for c in x)) for r in rows]
    links = [[(x, y) for g in doc for x in g[0] for y in g[1]] for doc in groups]
    documents = Counter(p for doc in links for p in set(doc))
    best = {}
    for (x, _), n in documents.items():
        best[x] = max(n, best.get(x, 0))
    want = Counter()
    for row, doc, pairs in zip(rows, groups, links, strict=True):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in doc)
        want[
            row[0], sum(len(g[0]) for g in doc), sum(len(g[1]) for g in doc), len(doc), len(pairs),
            sum(documents[p] == best[p[0]] for p in pairs), sum(documents[p] for p in pairs),
            hashlib.sha256(text.encode()).hexdigest() if doc else "",
        ] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, found string")
    found = alignment.aligned_documents(docs, FIRST, SECOND).collect()
    assert Counter(map(tuple, found)) == want
    assert alignment.aligned_documents(docs.limit(0), FIRST, SECOND).count() == 0


@pytest.mark.parametrize("pairs,shared", [(1, 1), (40, 2)])
def test_rare_and_frequent_rows_count_alike(spark, monkeypatch, pairs, shared):
    rows = [(i, t) for i, t in enumerate(texts())] + [(1000 + i, "one two\nthree") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = sorted(map(tuple, alignment.aligned_documents(docs, FIRST, SECOND).collect()))
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", pairs)
    monkeypatch.setattr(alignment, "FREQUENT_TEXTS", shared)
    assert sorted(map(tuple, alignment.aligned_documents(docs, FIRST, SECOND).collect())) == want
