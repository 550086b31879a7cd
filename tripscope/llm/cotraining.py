"""A quality classifier from few labels, by co-training two views of a document.

One classifier reads the text: its words and their shapes. The other sees only what is
known about the page: language, source, length and layout. Each round, both judge every
unlabelled document, and either one labels those it is surest about for the other to learn
from. At the end both are calibrated on labelled documents that neither was trained on, and
their odds are combined.

Texts are read once, into a table of features that all rounds and the final scores share.
Only the documents that a view learns from reach Spark's driver; parameters bound their number.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.common import read_documents, stored
from tripscope.sources.tables import read_table

#: Labelled documents used for training, at most.
LABELLED = 4000
ROUNDS = 5
#: Unlabelled documents that each view labels for the other in a round, at most.
TAUGHT = 200
#: And at most this share of them, so that in small tables too only the surest are taught.
TAUGHT_SHARE = 0.05
#: Least log-odds, for or against, at which a view is sure enough to teach.
SURE = 1.0
TEXT_FEATURES = 2048
PAGE_FEATURES = 256
WORDS_KEPT = 1 << 18
#: Training ends when no part of the gradient is larger; the steps only bound a fit that never settles.
SMALL = 1e-5
MOST_STEPS = 20_000


class WordFeatures(dict):
    """The places of a word and of its shape among the text features."""

    def __missing__(self, word: str) -> tuple[int, int]:
        if len(self) >= WORDS_KEPT:
            self.clear()
        if word.isalpha():
            shape = "A" if word[0].isupper() else "a"
        else:
            shape = re.sub(r"[^\W\d_]+", lambda m: "A" if m[0].isupper() else "a", re.sub(r"\d+", "0", word))
        found = tuple(xxhash.xxh32_intdigest(x) % TEXT_FEATURES for x in (word.lower(), f"shape {shape}"))
        self[word] = found
        return found


_words = WordFeatures()


def _word_counts(texts: pa.Array) -> pa.Array:
    """The places of each text's hashed words and shapes, and how often each occurs."""
    places, times = [], []
    for text in texts:
        at = [place for word in (text.as_py() or "").split() for place in _words[word]]
        counts = np.bincount(np.array(at, dtype=np.int64), minlength=TEXT_FEATURES)
        places.append(np.flatnonzero(counts))
        times.append(counts[places[-1]])
    ends = pa.array(np.cumsum([0, *map(len, places)]), pa.int32())
    flat = [np.concatenate([*x, np.zeros(0, np.int64)]) for x in (places, times)]
    lists = [pa.ListArray.from_arrays(ends, pa.array(x, t)) for x, t in zip(flat, (pa.int16(), pa.int32()), strict=True)]
    return pa.StructArray.from_arrays(lists, ["places", "times"])


def text_features(text: str) -> Column:
    """``places`` and ``times`` of the words and shapes in the column ``text``."""
    return F.arrow_udf(_word_counts, "places array<smallint>, times array<int>")(text)


def page_features() -> Column:
    """The places of what is known about a page: language, source and sizes by powers of two."""
    text = F.coalesce(F.col("text"), F.lit(""))
    chars, lines = F.length(text), F.regexp_count(text, F.lit("\n")) + 1

    def power(name: str, value: Column) -> Column:
        return F.concat(F.lit(name), F.floor(2 * F.log2(value + 1)).cast("string"))

    facts = F.array(
        F.concat(F.lit("lang "), F.coalesce("lang", F.lit("?"))),
        F.concat(F.lit("source "), F.coalesce("source", F.lit("?"))),
        power("chars ", chars),
        power("lines ", lines),
        power("line length ", chars / lines),
        power("bytes ", 100 * (F.octet_length(text) - chars) / F.greatest(F.lit(1), chars)),
    )
    return F.array_distinct(F.transform(facts, lambda x: F.pmod(F.xxhash64(x), F.lit(PAGE_FEATURES)).cast("smallint")))


@dataclass(frozen=True)
class ViewRows:
    """Documents as one view sees them: the features that each has, in flat arrays."""

    many: int
    row: np.ndarray
    place: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, places: pa.ListArray, times: pa.ListArray | None = None) -> ViewRows:
        """Damped counts, scaled to length one; without ``times`` every feature counts once."""
        row = np.repeat(np.arange(len(places)), pc.list_value_length(places).to_numpy(zero_copy_only=False))
        place = places.flatten().to_numpy()
        value = np.log1p(np.ones(len(place)) if times is None else times.flatten().to_numpy())
        length = np.sqrt(np.bincount(row, value**2, len(places)))
        return cls(len(places), row, place, value / np.maximum(1.0, length)[row])

    def odds(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.place], self.many) + weights[-1]

    def matrix(self, width: int) -> np.ndarray:
        found = np.zeros((self.many, width), np.float32)
        found[self.row, self.place] = self.value
        return found


def fit(rows: np.ndarray, labels: np.ndarray, penalty: float = 1e-4, start: np.ndarray | None = None) -> np.ndarray:
    """Logistic regression by accelerated gradient steps; the last weight is the bias.

    Steps go on from ``start`` until no part of the gradient exceeds ``SMALL``. When a step
    leads uphill, the next one starts without momentum.
    """
    rows = np.c_[rows, np.ones(len(rows), np.float32)]
    weights = ahead = np.zeros(rows.shape[1], np.float32) if start is None else start.astype(np.float32)
    since = 0
    for _ in range(MOST_STEPS):
        miss = 1 / (1 + np.exp(-np.clip(rows @ ahead, -30, 30))) - labels
        miss = miss.astype(np.float32)  # a wider type would copy the whole matrix in each step
        slope = miss @ rows / np.float32(max(1, len(rows))) + np.float32(penalty) * ahead
        new = ahead - np.float32(2) * slope
        if np.abs(slope).max() <= SMALL:
            return new
        since = 0 if slope @ (new - weights) > 0 else since + 1
        ahead = new + np.float32(since / (since + 3)) * (new - weights)
        weights = new
    return weights


@dataclass(frozen=True)
class CoTrained:
    """Weights of both views, their calibration (slope and offset), and the prior odds."""

    text: np.ndarray
    page: np.ndarray
    text_scale: np.ndarray
    page_scale: np.ndarray
    prior: float

    def calibrated(self, text_rows: ViewRows, page_rows: ViewRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds by text, by page and by both: independent views add up beyond the prior."""
        text = text_rows.odds(self.text) * self.text_scale[0] + self.text_scale[1]
        page = page_rows.odds(self.page) * self.page_scale[0] + self.page_scale[1]
        return text, page, text + page - self.prior


def _matrices(table: pa.Table) -> list[np.ndarray]:
    """The rows of a collected feature table as each view sees them."""
    words, page = table["words"].combine_chunks(), table["page"].combine_chunks()
    return [ViewRows.of(*words.flatten()).matrix(TEXT_FEATURES), ViewRows.of(page).matrix(PAGE_FEATURES)]


def view_odds(features: DataFrame, text: np.ndarray, page: np.ndarray) -> DataFrame:
    """``doc_id``, ``text_key`` and each view's log-odds, ``by_text`` and ``by_page``, of every row."""

    @F.arrow_udf("by_text double, by_page double")
    def both(places: pa.Array, times: pa.Array, facts: pa.Array) -> pa.Array:
        found = ViewRows.of(places, times).odds(text), ViewRows.of(facts).odds(page)
        # Rounded, so that equal rows tie whatever the order of their sums.
        return pa.StructArray.from_arrays([pa.array(np.round(x, 5)) for x in found], ["by_text", "by_page"])

    return features.select("doc_id", "text_key", both("words.places", "words.times", "page").alias("x")).select("doc_id", "text_key", "x.*")


def surest(odds: DataFrame, known: list[set[int]], good: float, taught: int) -> DataFrame:
    """What each view teaches the other: ``doc_id``, the ``view`` that learns and the ``label``.

    Each class gets the part of ``taught`` that it has among the labels (``good`` is that of the
    good ones), less where the view is not sure. Documents that the learner knows are left out.
    """
    picks = []
    for learner, by in ((1, F.col("by_text")), (0, F.col("by_page"))):
        new = odds.where(~F.col("doc_id").isin(known[learner]))
        for label, doubt, many in ((0, by, int(taught * (1 - good))), (1, -by, int(taught * good))):
            first = new.where(doubt < -SURE).orderBy(doubt, F.xxhash64("doc_id"), "doc_id").limit(many)
            picks.append(first.select("doc_id", "text_key", F.lit(learner).alias("view"), F.lit(label).alias("label")))
    return reduce(DataFrame.unionByName, picks)


def co_train(
    sample: pa.Table, pool: DataFrame, rounds: int = ROUNDS, taught: int = TAUGHT, among: DataFrame | None = None
) -> CoTrained:
    """Train both views on the labelled ``sample`` and on what they teach each other from ``pool``.

    ``among`` has the ``doc_id`` and ``text_key`` of those documents in ``pool`` that may be taught,
    if not all. Then only odds are joined with it, and the features, far larger, stay where they are.

    A random third of the sample is kept for calibration. Each class needs a few rows. Training
    ends early when neither view has anything left to teach.
    """
    sample = sample.sort_by("doc_id")
    labels, rows = sample["label"].to_numpy().astype(np.float64), _matrices(sample)
    held, own = np.split(np.random.default_rng(0).permutation(len(labels)), [len(labels) // 3])
    good = labels[own].mean() if len(own) else 0.5
    learned = [[(view[own], labels[own])] for view in rows]
    known: list[set[int]] = [set(), set()]
    weights: list[np.ndarray | None] = [None, None]

    def trained(view: int) -> np.ndarray:
        seen, marks = (np.concatenate(x) for x in zip(*learned[view], strict=True))
        return fit(seen, marks, start=weights[view])

    for _ in range(rounds):
        weights = [trained(view) for view in (0, 1)]
        odds = view_odds(pool, *weights)
        if among is not None:
            odds = odds.join(among, ["doc_id", "text_key"])
        picks = surest(stored(odds, "view-odds"), known, good, taught).distinct()
        # At most twice ``taught`` picks; a document that ``pool`` has twice is learned once.
        found = pool.join(F.broadcast(picks), ["doc_id", "text_key"]).groupBy("doc_id", "text_key", "view", "label")
        found = found.agg(F.min(F.struct("page", "words")).alias("x")).select("doc_id", "view", "label", "x.*")
        found = found.toArrow().sort_by([("doc_id", "ascending"), ("view", "ascending")])
        if not len(found):
            break
        for view, seen in enumerate(_matrices(found)):
            new = found["view"].to_numpy() == view
            learned[view].append((seen[new], found["label"].to_numpy()[new]))
            known[view].update(found["doc_id"].to_numpy()[new].tolist())
    weights = [trained(view) for view in (0, 1)]
    raw = [(x[held] @ w[:-1] + w[-1])[:, None] for x, w in zip(rows, weights, strict=True)]
    scales = [fit(x / 4, labels[held], 1e-3) / (4, 1) for x in raw]
    prior = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    return CoTrained(weights[0], weights[1], scales[0], scales[1], prior)


def labelled_sample(features: DataFrame, labels: DataFrame, most: int = LABELLED) -> DataFrame:
    """A bounded, repeatable random sample of the labelled documents, with ``label`` 1 (good) or 0."""
    good = F.when((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), 1).otherwise(0)
    chosen = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min(good).alias("label"))
    chosen = chosen.orderBy(F.xxhash64(F.lit(7), "doc_id"), "doc_id").limit(most)
    picked = features.join(F.broadcast(chosen), "doc_id")
    return picked.groupBy("doc_id").agg(F.min(F.struct("page", "words", "label")).alias("x")).select("doc_id", "x.*")


def unlabelled_pool(features: DataFrame, labels: DataFrame) -> DataFrame:
    """All documents without a label, ``doc_id`` first among ``features``. Equal texts count once, so that copies don't crowd out others."""
    others = features.where("doc_id is not null").join(labels.where("quality is not null").select("doc_id"), "doc_id", "left_anti")
    columns = [c for c in features.columns if c != "text_key"]
    return others.groupBy("text_key").agg(F.min(F.struct(*columns)).alias("x")).select("text_key", "x.*")


def classified(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id``, ``text_score``, ``page_score``, ``score`` and ``kept`` for every row.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``. Scores are probabilities of
    good quality. Null texts count as empty and missing facts as unknown. Without any
    label both views are undecided: all scores are 0.5.
    """
    key = F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")
    features = stored(docs.select("doc_id", key, page_features().alias("page"), text_features("text").alias("words")), "features")
    others = stored(unlabelled_pool(features.select("doc_id", "text_key"), labels), "unlabelled")
    taught = min(TAUGHT, int(TAUGHT_SHARE * others.count()))
    model = co_train(labelled_sample(features, labels).toArrow(), features, taught=taught, among=others)

    @F.arrow_udf("text_score double, page_score double, score double")
    def scores(places: pa.Array, times: pa.Array, facts: pa.Array) -> pa.Array:
        found = np.array(model.calibrated(ViewRows.of(places, times), ViewRows.of(facts)))
        chances = 1 / (1 + np.exp(-np.clip(found, -30, 30)))
        return pa.StructArray.from_arrays([pa.array(x) for x in chances], ["text_score", "page_score", "score"])

    scored = features.select("doc_id", scores("words.places", "words.times", "page").alias("x")).select("doc_id", "x.*")
    return scored.withColumn("kept", F.col("score") >= least)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The co-trained classifier's verdict on every document."""
    return classified(read_documents(spark, folder), read_table(spark, folder, "labels"))
