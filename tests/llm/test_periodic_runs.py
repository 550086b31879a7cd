"""Runs of repeated words against a search by the definition. All texts are made up for the tests."""

import hashlib
import re

import numpy as np
import pytest

from tripscope.llm import periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words):
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(12, 2 * q):
                found.setdefault((start, i + q - start), q)
    return sorted((s, length, q) for (s, length), q in found.items())


def texts():
    rng = np.random.default_rng(1)
    yield from ([], [0], [0] * 11, [0] * 12, [0] * 700, [0, 1] * 6, [0, 1, 2] * 4 + [0], list(range(40)) * 2)
    yield [0, 1, 0, 1, 0, 1, 0, 1, 0] * 2
    for length, letters in [(60, 2), (300, 2), (200, 3)] * 25:
        yield rng.integers(0, letters, length).tolist()
    for _ in range(60):
        words = []
        while len(words) < 250:
            part = rng.integers(0, rng.integers(1, 5), rng.integers(1, 24)).tolist()
            words += (part * rng.integers(1, 8))[: rng.integers(1, 90)]
        yield words
    a, b = [0], [0, 1]
    while len(b) < 600:
        a, b = b, b + a
    yield b


@pytest.mark.parametrize("together", [False, True])
def test_all_runs_are_found(together):
    cases = [np.array(t, np.int64) for t in texts()]
    if not together:
        for words in cases:
            assert list(map(tuple, periodic_runs.word_runs(words).tolist())) == plain_runs(words.tolist())
        return
    joined = np.concatenate([t + 1000 * i for i, t in enumerate(cases)])
    starts = np.cumsum([0, *map(len, cases)])
    want = [(s + at, length, q) for t, at in zip(cases, starts.tolist(), strict=False) for s, length, q in plain_runs(t.tolist())]
    assert list(map(tuple, periodic_runs.word_runs(joined).tolist())) == want


def test_runs_of_documents(spark):
    given = [
        None, "", "\n \t", "one", "a b c " * 9 + "end", "\x0bx " * 12, "same\n" * 30 + "é ü\x1cz 中 " * 5, "no runs in here at all",
        " ".join(f"w{n % 700}" for n in range(1500)), "a b c " * 9 + "end",
    ]
    rows = [(i, t, "x", "x") for i, t in enumerate(given)] + [(None, "z " * 20, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, length string")
    digests = {r["doc_id"]: r for r in periodic_runs.run_digests(docs).collect()}
    found = periodic_runs.with_runs(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        text = "z " * 20 if row["doc_id"] is None else given[row["doc_id"]]
        words = WORD.findall(text or "")
        runs = plain_runs(words)
        kept = [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)]
        assert (row["n_words"], [tuple(r) for r in row["runs"]], row["collapsed"]) == (len(words), runs, " ".join(kept))
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        digest = digests[row["doc_id"]]
        assert digest["n_runs"] == len(runs)
        want = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        assert tuple(digest[c] for c in ("start", "length", "period", "exponent_milli")) == want
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert digest["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert digest["collapsed_sha256"] == hashlib.sha256(" ".join(kept).encode()).hexdigest()
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0
