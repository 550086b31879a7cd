"""Align two tokenizers over a corpus and count which of their tokens stand for each other.

The first tokenizer is byte-level BPE (a ``tokenizers`` file), the second SentencePiece BPE
with byte fallback. Both encode a text behind one space. Where tokens of both end at the
same byte, the text is cut into groups; the tokens of a group are linked with each other.

Repeated texts are frequent in crawled corpora, so texts are shuffled in full and each
distinct one is tokenized and aligned once; its pairs count as often as documents hold it.

Neither tokenizer joins a word with the white space behind it. Within a task each distinct
word is therefore aligned once, together with the character before it, and a text is put
together from its words. Texts with other white space than single spaces and line feeds
between words are aligned as a whole.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.common import read_documents, stored
from tripscope.llm.word_tokens import slices, spans

TEXT_BYTES = 1 << 20
#: Aligned words kept in memory.
WORDS_KEPT = 3 << 16
#: The most pairs that are broadcast; the others are joined by a shuffle.
FREQUENT_PAIRS = 1 << 17
#: The most texts that are broadcast because many documents share them.
FREQUENT_TEXTS = 1000
#: In a pair's number, ids of the first tokenizer count this much. Vocabularies are smaller.
FIRST_ID = 1 << 20
#: White space that is not a single space or line feed between two words.
UNEVEN = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]{2}|^[\s\x0b\x1c-\x1f\x{85}\p{Z}]|[\s\x0b\x1c-\x1f\x{85}\p{Z}]$"
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _byte_level() -> dict[str, int]:
    """The bytes behind the characters of a byte-level vocabulary: visible Latin-1 characters
    stand for themselves, the other bytes for the characters from 256 on."""
    visible = [b for b in range(256) if chr(b).isprintable() and b != 32]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _strings(numbers: int, end: str) -> np.ndarray:
    return np.array([f"{i}{end}" for i in range(numbers)], dtype=object)


class Aligner:
    """Aligns texts by two tokenizers, keeping what it found for words seen before."""

    def __init__(self, first: str, second: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.a = Tokenizer.from_file(os.path.expandvars(first))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=os.path.expandvars(second))
        letters = _byte_level()
        entries = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(letters[c] for c in e) if all(c in letters for c in e) else e.encode() for e in entries]
        pieces = map(self.b.id_to_piece, range(self.b.vocab_size()))
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.lengths = [np.array(list(map(len, x)), np.int64) for x in (self.a_bytes, self.b_bytes)]
        self.inner = [_strings(len(x), ",") for x in self.lengths]
        self.last = [_strings(len(self.a_bytes), "|"), _strings(len(self.b_bytes), ";")]
        self.line_start = self.b.piece_to_id("▁a")
        self.forget()

    def forget(self) -> None:
        """Drop all words."""
        self.rows: dict[str, int] = {}
        self.right = np.empty(0, bool)
        self.counts = np.empty((0, len(COUNTS)), np.int64)
        self.groups = np.empty(0, object)
        self.sizes = np.empty(0, np.int64)
        self.pairs = np.empty((2, 0), np.int64)

    def _learn(self, words: list[str]) -> None:
        """Align words (with a line feed before them, or else a space) and texts as a whole."""
        begun = [w if w.startswith("\n") else " " + w for w in words]
        a = [x.ids for x in self.a.encode_batch_fast(begun, add_special_tokens=False)]
        b = self.b.encode(["a" + w if w.startswith("\n") else w for w in words], num_threads=1)
        for i, w in enumerate(words):
            if w.startswith("\n"):
                b[i] = b[i][1:] if b[i][0] == self.line_start else []
        self._align([x.encode() for x in begun], a, b)
        self.rows.update(zip(words, range(len(self.rows), len(self.rows) + len(words)), strict=True))

    def _align(self, texts: list[bytes], a: list[list[int]], b: list[list[int]]) -> None:
        """Add a row for each text from the ids that both tokenizers gave it."""
        whole = [[b"".join(map(table.__getitem__, ids)) for ids in x] for table, x in ((self.a_bytes, a), (self.b_bytes, b))]
        right = np.array([t == x == y for t, x, y in zip(texts, *whole, strict=True)], bool)
        a, b = ([ids if ok else [] for ids, ok in zip(x, right.tolist(), strict=True)] for x in (a, b))
        ids = [np.array([i for x in y for i in x], np.int64) for y in (a, b)]
        counts = [np.array(list(map(len, x)), np.int64) for x in (a, b)]
        ends = [np.cumsum(length[i]) for length, i in zip(self.lengths, ids, strict=True)]
        cuts = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(cuts, e) for e in ends]
        sizes = [np.bincount(g, minlength=len(cuts)) for g in group]
        owner = np.zeros(len(cuts), np.int64)
        owner[group[0]] = np.repeat(np.arange(len(texts)), counts[0])

        # The groups as text: tokens of A, a bar, tokens of B, a semicolon.
        before = [np.r_[0, np.cumsum(s)] for s in sizes]
        written = np.empty(len(ids[0]) + len(ids[1]), object)
        for side, places in enumerate((np.arange(len(ids[0])) + before[1][group[0]], np.arange(len(ids[1])) + before[0][group[1] + 1])):
            last = np.r_[group[side][1:] != group[side][:-1], True][: len(ids[side])]
            written[places] = np.where(last, self.last[side][ids[side]], self.inner[side][ids[side]])
        bounds = np.r_[0, np.cumsum(counts[0] + counts[1])].tolist()
        written = written.tolist()
        strings = np.array(["".join(written[i:j]) for i, j in zip(bounds, bounds[1:], strict=False)], object)

        # Links: each distinct token of A with each distinct one of B in its group.
        found = []
        for side in (0, 1):
            keys, times = np.unique(group[side] * len(self.lengths[side]) + ids[side], return_counts=True)
            found.append((*np.divmod(keys, len(self.lengths[side])), times))
        (in_group, token, times), (other_group, other, other_times) = found
        partners = np.bincount(other_group, minlength=len(cuts))
        many = partners[in_group]
        with_b = spans((np.cumsum(partners) - partners)[in_group], many)
        pairs = np.repeat(token, many) * FIRST_ID + other[with_b]
        links = np.repeat(times, many) * other_times[with_b]

        def each(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
            return np.bincount(rows, values, minlength=len(texts)).astype(np.int64)

        numbers = [counts[0], counts[1], each(np.ones(len(cuts)), owner), each(sizes[0] * sizes[1], owner)]
        self.right = np.r_[self.right, right]
        self.counts = np.r_[self.counts, np.stack(numbers, axis=1)]
        self.groups = np.r_[self.groups, strings]
        self.sizes = np.r_[self.sizes, each(np.ones(len(pairs)), np.repeat(owner[in_group], many))]
        self.pairs = np.c_[self.pairs, np.stack([pairs, links])]

    def align(self, texts: pa.Array) -> dict[str, pa.Array]:
        """For each text the ``COUNTS``, the digest of its groups, and its distinct pairs of
        ids (``FIRST_ID`` times the first plus the second) with their links."""
        texts = texts.cast(pa.large_string())
        uneven = pc.match_substring_regex(texts, UNEVEN)
        words = pc.split_pattern(pc.replace_substring(pc.if_else(uneven, "", texts), "\n", " \n"), " ")
        found = words.flatten().dictionary_encode()
        names = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.rows) + len(names) > WORDS_KEPT:
            self.forget()
        if new := [w for w in names if w not in self.rows]:
            self._learn(new)
        rows = np.fromiter(map(self.rows.__getitem__, names), np.int64, len(names))[found.indices.to_numpy()]
        sizes = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        whole = np.flatnonzero(uneven.to_numpy(zero_copy_only=False))
        if len(whole):
            odd = texts.take(pa.array(whole)).to_pylist()
            at = len(self.right)
            self._align(
                [b" " + t.encode() for t in odd],
                [x.ids for x in self.a.encode_batch_fast([" " + t for t in odd], add_special_tokens=False)],
                self.b.encode(odd, num_threads=1),
            )
            rows[(np.cumsum(sizes) - sizes)[whole]] = np.arange(at, at + len(whole))
        result = self._joined(rows, sizes)
        if len(whole):
            self._cut(at)
        return result

    def _cut(self, rows: int) -> None:
        """Forget the rows from this one on, which belong to whole texts."""
        self.pairs = self.pairs[:, : self.sizes[:rows].sum()]
        self.right, self.counts, self.groups, self.sizes = (x[:rows] for x in (self.right, self.counts, self.groups, self.sizes))

    def _joined(self, rows: np.ndarray, sizes: np.ndarray) -> dict[str, pa.Array]:
        starts = np.cumsum(sizes) - sizes
        right = np.logical_and.reduceat(self.right[rows], starts)
        counts = np.add.reduceat(self.counts[rows], starts) * right[:, None]
        strings = self.groups[rows].tolist()
        digests = [
            hashlib.sha256("".join(strings[i : i + n])[:-1].encode()).hexdigest() if a else ""
            for i, n, a in zip(starts.tolist(), sizes.tolist(), counts[:, 0].tolist(), strict=True)
        ]
        many = self.sizes[rows]
        places = spans((np.cumsum(self.sizes) - self.sizes)[rows], many)
        owner = np.repeat(np.repeat(np.arange(len(sizes)), sizes), many)
        places, owner = places[right[owner]], owner[right[owner]]
        width = len(self.a_bytes) * FIRST_ID
        keys = owner * width + self.pairs[0][places]
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
        links = np.add.reduceat(self.pairs[1][places][order], first) if len(first) else first
        owner, pairs = np.divmod(keys[first], width)
        offsets = pa.array(np.searchsorted(owner, np.arange(len(sizes) + 1)), pa.int32())
        return dict(zip(COUNTS, map(pa.array, counts.T.copy()), strict=True)) | {
            "groups_sha256": pa.array(digests, pa.string()),
            "pairs": pa.ListArray.from_arrays(offsets, pa.array(pairs)), "links": pa.ListArray.from_arrays(offsets, pa.array(links)),
        }


@cache
def aligner(first: str, second: str) -> Aligner:
    """The aligner of two tokenizer files, loaded once in each Python process."""
    return Aligner(first, second)


def aligned_texts(docs: DataFrame, first: str, second: str, text_column: str = "text") -> DataFrame:
    """Each distinct text that is not empty, by its SHA-256 ``digest``: how many ``copies`` it has,
    its counts and groups, and its ``pairs`` with their ``links``."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text=0, most=TEXT_BYTES):
            columns = {"digest": batch.column(1), "copies": batch.column(2)} | aligner(first, second).align(batch.column(0))
            yield pa.RecordBatch.from_pydict(columns)

    text = F.col(text_column)
    distinct = docs.where(F.length(text) > 0).groupBy(text.alias("text")).agg(F.count(F.lit(1)).alias("copies"))
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return distinct.select("text", _digest("text").alias("digest"), "copies").mapInArrow(
        align, f"digest binary, copies long, {counts}, groups_sha256 string, pairs array<long>, links array<long>"
    )


def _digest(text: str) -> F.Column:
    return F.unhex(F.sha2(F.col(text), 256))


def pair_counts(texts: DataFrame) -> DataFrame:
    """For each pair of ids, how many ``documents`` hold it linked, and whether no other
    partner of its first id has more (``best``)."""
    counts = texts.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("documents"))
    counts = stored(counts.withColumn("a", F.expr(f"pair div {FIRST_ID}")), "pair-counts")
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def aligned_documents(
    docs: DataFrame, first: str, second: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """How well two tokenizers agree on each document, one row per row of ``docs``.

    Beside the counts of tokens, groups and links: ``n_best``, the links whose pair is the
    most frequent one of its first id in the corpus, ``count_sum``, the documents that hold
    each link's pair, summed, and ``groups_sha256``. Null and empty texts, and those that a
    tokenizer does not give back byte for byte, have zeros and an empty digest.

    The most frequent pairs and texts, at most so many, are broadcast. So no pair and no
    text that is left for the shuffled joins has more than a small share of the rows.
    """
    texts = stored(aligned_texts(docs, first, second, text_column).withColumn("number", F.monotonically_increasing_id()), "aligned-texts")
    counts = stored(pair_counts(texts), "pair-scores")
    least = (counts.agg(F.sum("documents")).first()[0] or 0) // FREQUENT_PAIRS + 1
    linked = texts.select("number", F.explode(F.arrays_zip("pairs", "links")).alias("p")).select("number", "p.*").withColumnRenamed("pairs", "pair")
    marked = linked.join(F.broadcast(counts.where(F.col("documents") >= least)), "pair", "left")
    rare = marked.where(F.col("documents").isNull()).drop("documents", "best").join(counts.where(F.col("documents") < least), "pair")
    scores = marked.where(F.col("documents").isNotNull()).unionByName(rare).groupBy("number").agg(
        F.sum(F.when(F.col("best"), F.col("links"))).alias("n_best"), F.sum(F.col("links") * F.col("documents")).alias("count_sum")
    )
    names = [*COUNTS, "n_best", "count_sum", "groups_sha256"]
    found = stored(texts.drop("pairs", "links").join(scores, "number", "left").select("digest", "copies", F.struct(*names).alias("found")), "text-scores")

    least = (found.agg(F.sum("copies")).first()[0] or 0) // FREQUENT_TEXTS + 1
    shared = found.where(F.col("copies") >= least).select("digest", F.col("found").alias("shared"))
    keyed = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(_digest(text_column), F.expr("X''")).alias("digest"))
    keyed = keyed.join(F.broadcast(shared), "digest", "left")
    # Documents that are done get a digest of their own, so that they spread evenly.
    open_digest = F.when(F.col("shared").isNull() & (F.length("digest") > 0), F.col("digest")).otherwise(
        F.xxhash64("doc_id", F.monotonically_increasing_id()).cast("string").cast("binary")
    )
    others = found.where(F.col("copies") < least).select("digest", "found")
    joined = keyed.withColumn("digest", open_digest).join(others, "digest", "left").withColumn("found", F.coalesce("shared", "found"))
    return joined.select(
        "doc_id", *[F.coalesce(F.col("found")[n], F.lit(0)).alias(n) for n in names[:-1]], F.coalesce(F.col("found")[names[-1]], F.lit("")).alias(names[-1])
    )


def document_alignment(
    spark: SparkSession, folder: str, first: str = "$TOKENIZER_DIR/byte_bpe_50k.json", second: str = "$TOKENIZER_DIR/piece_bpe_32k.model"
) -> DataFrame:
    """Align a byte-level and a SentencePiece tokenizer over all documents."""
    return aligned_documents(read_documents(spark, folder), first, second)
