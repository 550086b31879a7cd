"""Find passages in which a text repeats itself, word for word, at a fixed distance.

A run is a stretch of words with smallest period q (words q apart are identical) that is
at least 12 words and two periods long and that no neighbouring word extends.

The dictionary of basic factors names every stretch of 1, 2, 4, 8, ... words, so that two
equal stretches of a text have equal names; a stretch twice as long is named by the pair of
its halves. Only stretches that come up again in the same text go on to the next length,
which in ordinary prose are soon none. Occurrences of one stretch that follow each other
within twice its length lie in few arithmetic progressions, and the distances between and
within these propose the periods. Each proposal is extended to both sides by comparing
names, the longest first, and proposals that end up as the same run count once.

A text of n words takes time and memory in proportion to n log n, however often it repeats
itself. Texts are independent of each other; many are searched at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.word_tokens import slices

LEAST_WORDS = 12
#: Length from which on factors propose periods: every run holds two such factors a period apart.
FIRST_FACTOR = 4
TEXT_BYTES = 1 << 22


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys come up more than once, ordered by key and place, and a number for each key."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]]
    again = ~new | ~np.r_[new[1:], True]
    return order[again], np.cumsum(new)[again]


def _factors(words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length 1, 2, 4, ...: the length, a name for the factor at each place, and the
    places of repeated factors ordered by name and place, with their names.

    ``words`` are numbers that differ between texts. A factor that comes up once has a
    negative name of its own, as has the place behind the last word.
    """
    length, places, keys = 1, np.arange(len(words)), words
    while len(places):
        chosen, found = _repeated(keys)
        if not len(chosen):
            return
        places = places[chosen]
        names = -1 - np.arange(len(words) + 1)
        names[places] = found
        yield length, names, places, found
        places = np.sort(places)
        places = places[places + length < len(words)]
        places = places[names[places + length] >= 0]
        keys = names[places] * (len(words) + 1) + names[places + length]
        length *= 2


def _proposals(length: int, places: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods at which a factor of this length comes up again.

    Occurrences at most half a length apart form one progression. Two progressions of a
    factor can be matched at several distances; all of them show between the first place
    of one and some place of the other.
    """
    new = np.r_[True, (names[1:] != names[:-1]) | (places[1:] - places[:-1] > length // 2)]
    own = np.cumsum(new) - 1
    first, name = places[new], names[new]
    starts, periods = [], []
    if length == FIRST_FACTOR:
        second = np.flatnonzero(~new & np.r_[False, new[:-1]])
        starts.append(places[second - 1])
        periods.append(places[second] - places[second - 1])
    for away in (1, 2, 3):
        for other in (own + away, own - away):
            inside = (other >= 0) & (other < len(first))
            at, there = places[inside], other[inside]
            same = name[there] == names[inside]
            at, there = at[same], first[there[same]]
            starts.append(np.minimum(at, there))
            periods.append(np.abs(at - there))
    start, period = np.concatenate(starts), np.concatenate(periods)
    fits = (period < 2 * length) & (period >= (length if length > FIRST_FACTOR else 1))
    return start[fits], period[fits]


def word_runs(words: np.ndarray) -> np.ndarray:
    """All runs as rows of start, length and period, ordered by start and period."""
    levels, starts, periods = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for length, names, places, found in _factors(words):
        levels.append(names)
        if length >= FIRST_FACTOR:
            start, period = _proposals(length, places, found)
            starts.append(start)
            periods.append(period)
    size = len(words) + 1
    keys = np.unique(np.concatenate(periods) * size + np.concatenate(starts))
    keys = keys[np.r_[True, keys[1:] != keys[:-1] + 1][: len(keys)]]
    period, low = np.divmod(keys, size)
    high, left = low.copy(), low.copy()
    for step in reversed(range(len(levels))):
        names = levels[step]
        same = names[np.minimum(high, size - 1)] == names[np.minimum(high + period, size - 1)]
        high = high + (same.astype(np.int64) << step)
        back = left - (1 << step)
        same = (back >= 0) & (names[np.maximum(back, 0)] == names[np.maximum(back + period, 0)])
        left = np.where(same, back, left)
    length = high + period - left
    runs = np.stack([left, length, period], axis=1)[length >= np.maximum(LEAST_WORDS, 2 * period)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _numbered_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as numbers that differ between texts, and where each text ends."""
    words = pc.ascii_split_whitespace(texts)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy(zero_copy_only=False))
    found = words.flatten().dictionary_encode()
    empty = pc.index(found.dictionary, pa.scalar("", found.dictionary.type)).as_py()
    codes = found.indices.to_numpy().astype(np.int64)
    owner, codes = owner[codes != empty], codes[codes != empty]
    ends = np.cumsum(np.bincount(owner, minlength=len(texts)))
    return owner * (len(found.dictionary) + 1) + codes, ends


def with_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's ``n_words``, ``runs`` (an array of start, length and period, in word
    numbers from 0, ordered by start and period) and ``collapsed`` text, one row per row of
    ``docs``.

    The collapsed text keeps the first period of every run and drops the rest of it; its
    words are joined by single spaces. A null text has no words, like an empty one.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text=1, most=TEXT_BYTES):
            texts = pc.fill_null(batch.column(1).cast(pa.large_string()), "")
            words, ends = _numbered_words(texts)
            runs = word_runs(words)
            dropped = np.zeros(len(words) + 1, np.int64)
            np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
            np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(dropped) == 0
            owner = np.searchsorted(ends, runs[:, 0], side="right")
            offsets = np.searchsorted(owner, np.arange(len(ends) + 1))
            starts = np.r_[0, ends[:-1]]
            runs[:, 0] -= starts[owner]
            collapsed = []
            for row, text in enumerate(texts.cast(pa.large_binary())):
                parts = text.as_py().split()
                if offsets[row] < offsets[row + 1]:
                    parts = [w for w, k in zip(parts, kept[starts[row] : ends[row]].tolist(), strict=True) if k]
                collapsed.append(b" ".join(parts))
            items = pa.StructArray.from_arrays([pa.array(c) for c in runs.T.copy()], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(ends - starts), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items),
                    pa.array(collapsed, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    run = "struct<start: long, length: long, period: long>"
    return docs.select(id_column, text_column).mapInArrow(
        search, f"doc_id {kind}, n_words long, runs array<{run}>, collapsed string"
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document, how many runs it has, its longest one, and digests of all runs and of
    the collapsed text.

    Of equally long runs the first counts, then that with the smaller period. Without runs
    its columns are null.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    return with_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
