"""Score documents by the cross-entropy difference of two matched n-gram models.

One model is trained on documents known to be good, the other on the whole corpus. Both
are bigram models with the same vocabulary and the same smoothing, so they differ only in
what they have read. A word's loss under the target model less its loss under the background
model says how much more it belongs to the corpus at large; the mean over a document is its
score, and low scores mark text like the target's.

The vocabulary is every word that the corpus has ``LEAST_COUNT`` times; all others are one
unknown word. The models grow with the corpus: every bigram has a count of its own. Words and
bigrams go by 64-bit hashes.

Most bigrams of a corpus come up once, so a table with a row for each is larger than the
texts. Instead the texts are split once and kept as files of word numbers. Each file sends
its distinct words, and then its distinct bigrams, to the tasks that add them up, as sorted
and compressed arrays. It gets back what the corpus has of each, in the same order, which is
mostly the number 1 and takes next to no room. No task holds a whole model.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.common import read_documents, stored
from tripscope.session import work_folder
from tripscope.sources.tables import read_table

#: How often the corpus has a word of the vocabulary.
LEAST_COUNT = 3
#: A task adds up the counts of about so many words of text.
FREQUENT = 1 << 22
#: Words after which a file ends; a longer text has a file of its own.
FILE_WORDS = 1 << 21
#: Share of the bigram estimate in a probability, and of the uniform one in the rest.
BIGRAM_SHARE = 0.5
UNIFORM_SHARE = 0.01
#: Losses are whole numbers of 1/UNIT, so their sums don't depend on the order of rows.
UNIT = 1 << 20
#: What stands for the start of a text and for all words outside the vocabulary.
START, UNKNOWN = 0, 1

Batches = Iterator[pa.RecordBatch]


class WordNumbers(dict):
    """Numbers words from 1 as they come up; 0 is the start of a text."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self) + 1
        return number


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 as compressed bytes, the lowest byte of all of them first."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * size, codec="zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view("<u8").reshape(size)


class WordFile:
    """The texts of one file, of which those at the places ``good`` are good.

    ``documents`` has ``doc_id`` and ``n_words``; ``words`` the hashes of the distinct words by
    their number; ``own`` the numbers of all words, and ``last`` of those before them.
    """

    def __init__(self, path: str, good: list[int]):
        system, place = fs.FileSystem.from_uri(path)
        with system.open_input_file(place) as file:
            self.documents = pa.ipc.open_stream(file).read_all()
        packed = self.documents.schema.metadata
        self.words, self.own = unpack(packed[b"words"]), unpack(packed[b"own"]).astype(np.int64)
        self.sizes = self.documents["n_words"].to_numpy()
        self.ends = np.cumsum(self.sizes)
        self.last = np.roll(self.own, 1)
        self.last[(self.ends - self.sizes)[self.sizes > 0]] = 0
        self.good = np.repeat(np.isin(np.arange(len(self.sizes)), good).astype(float), self.sizes)

    def word_counts(self) -> np.ndarray:
        """How often each distinct word comes up in all texts and in good ones, and before a word in both."""
        return np.array([np.bincount(x, w, len(self.words)) for x in (self.own, self.last) for w in (None, self.good)])

    def bigrams(self, known: np.ndarray) -> tuple[np.ndarray, ...]:
        """The distinct bigrams' sorted hashes, where each first is, and which one every word ends.

        Words that are not ``known`` are the unknown word, in either place."""
        names = np.where(known, self.words, np.uint64(UNKNOWN))
        before = names << np.uint64(1) | names >> np.uint64(63)
        return np.unique(before[self.last] ^ names[self.own], return_index=True, return_inverse=True)


def write_word_files(docs: DataFrame, folder: str) -> DataFrame:
    """Split all texts into words in lower case and return the table of files: ``name``, ``words``, ``doc_ids``."""

    def write(batches: Batches) -> Batches:
        system, place = fs.FileSystem.from_uri(folder)
        system.create_dir(place, recursive=True)
        numbers, rows, own, held = WordNumbers(), [], [], 0

        def file() -> pa.RecordBatch:
            name = uuid.uuid4().hex
            words = np.array([START, *map(xxhash.xxh64_intdigest, numbers)], np.uint64)
            ids = pa.chunked_array(rows).combine_chunks()
            table = pa.table({"doc_id": ids, "n_words": pa.array([len(x) for x in own], pa.int64())})
            table = table.replace_schema_metadata({"words": pack(words), "own": pack(np.concatenate(own))})
            with system.open_output_stream(f"{place}/{name}") as out, pa.ipc.new_stream(out, table.schema) as writer:
                writer.write_table(table)
            listed = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([held]), listed], ["name", "words", "doc_ids"])

        for batch in batches:
            start = 0
            for i, text in enumerate(batch.column("text")):
                words = (text.as_py() or "").lower().split()
                own.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
                held += len(words)
                if held >= FILE_WORDS or i == len(batch) - 1:
                    rows.append(batch.column("doc_id").slice(start, i + 1 - start))
                    start = i + 1
                if held >= FILE_WORDS:
                    yield file()
                    numbers, rows, own, held = WordNumbers(), [], [], 0
        if own:
            yield file()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", "text").mapInArrow(write, f"name string, words long, doc_ids array<{id_type}>"), "word-file-table")


def good_places(files: DataFrame, names: list[str], target: DataFrame) -> DataFrame:
    """For each ``file``, by its number in ``names``, the places of its ``good`` documents. Only ids are joined, no texts."""
    numbers = files.sparkSession.createDataFrame(list(enumerate(names)), "file long, name string")
    placed = files.join(F.broadcast(numbers), "name").select("file", F.posexplode("doc_ids").alias("place", "doc_id"))
    chosen = target.select("doc_id").distinct().withColumn("chosen", F.lit(True))
    good = F.collect_list(F.when(F.col("chosen"), F.col("place"))).alias("good")
    return stored(placed.join(chosen, "doc_id", "left").groupBy("file").agg(good), "good-places")


def _sent(file: int, keys: np.ndarray, counts: np.ndarray, tasks: int) -> pa.RecordBatch:
    """Sorted hashes with their counts, a row for each task that adds up a range of hashes."""
    task = (keys >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32)
    cuts = np.searchsorted(task, np.arange(tasks + 1, dtype=np.uint64))
    rows = [
        {"file": file, "task": t, "keys": pack(np.diff(keys[a:b], prepend=np.uint64(0))), "counts": pack(counts[:, a:b].ravel())}
        for t, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)) if a < b
    ]
    return pa.RecordBatch.from_pylist(rows, pa.schema([("file", pa.int64()), ("task", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())]))


def _received(rows: list[dict], columns: int) -> np.ndarray:
    """The corpus's counts of all hashes that a file has sent, in their order."""
    rows = sorted(rows, key=lambda r: r["task"])
    return np.concatenate([unpack(r["counts"]).reshape(columns, -1) for r in rows], axis=1).astype(np.int64)


def corpus_counts(sent: DataFrame, tasks: int, columns: int, summary: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """The rows of ``sent`` with the sum of each hash's counts over all files instead of its own.

    ``summary`` makes one more row per task, of no file, from the distinct hashes and their sums.
    """

    def add_up(batches: Batches) -> Batches:
        rows = [row for batch in batches for row in batch.to_pylist()]
        if not rows:
            return
        keys, which = np.unique(np.concatenate([np.cumsum(unpack(r["keys"]), dtype=np.uint64) for r in rows]), return_inverse=True)
        counts = np.concatenate([unpack(r["counts"]).reshape(columns, -1) for r in rows], axis=1)
        sums = np.array([np.bincount(which, c, len(keys)) for c in counts]).astype(np.int64)
        at = 0
        for row in rows:
            size = int.from_bytes(row["keys"][:8], "little")
            found = pack(sums[:, which[at : at + size]].ravel())
            yield pa.RecordBatch.from_pydict({"file": [row["file"]], "task": [row["task"]], "counts": [found]})
            at += size
        if summary:
            yield pa.RecordBatch.from_pydict({"file": pa.array([None], pa.int64()), "task": [rows[0]["task"]], "counts": [pack(summary(keys, sums))]})

    return sent.repartitionById(tasks, F.col("task").cast("int")).mapInArrow(add_up, "file long, task long, counts binary")


def cross_entropy_difference(docs: DataFrame, target: DataFrame, least: int = LEAST_COUNT, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id``, ``n_words``, ``target_loss``, ``background_loss`` and ``score`` of every row.

    ``docs`` has ``doc_id`` and ``text``; ``target`` has the ``doc_id`` of each good document. Losses
    are means per word. The score is their difference: the lower, the more like the target.
    Texts without words and null texts have no losses and no score. Without any target
    document, that model knows nothing, and scores only tell common from rare words.
    A task adds up the counts of about ``frequent`` words of text.
    """
    folder = work_folder(docs.sparkSession, "word-files")
    files = write_word_files(docs, folder)
    written = files.select("name", "words").collect()
    names, tasks = [r["name"] for r in written], 1 + sum(r["words"] for r in written) // frequent
    places = good_places(files, names, target)
    by_file = (max(1, len(names)), F.col("file").cast("int"))
    sent = "file long, task long, keys binary, counts binary"

    def is_known(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return (counts[0] >= least) | (words == START)

    def send_words(batches: Batches) -> Batches:
        for row in (row for batch in batches for row in batch.to_pylist()):
            file = WordFile(f"{folder}/{names[row['file']]}", row["good"])
            order = np.argsort(file.words)
            yield _sent(row["file"], file.words[order], file.word_counts()[:, order], tasks)

    def vocabulary(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        known = is_known(words, counts)
        return np.array([known.sum(), *counts[:, known].sum(axis=1), *counts[:2].sum(axis=1)])

    words = places.repartitionById(*by_file).mapInArrow(send_words, sent)
    words = stored(corpus_counts(words, tasks, 4, vocabulary), "word-counts")
    sums = sum((unpack(r["counts"]).astype(np.int64) for r in words.where("file is null").collect()), np.zeros(7, np.int64))
    # The start of a text counts as known, and the unknown word is one more.
    width, total = int(sums[0]) + 1, sums[5:]
    unknown = np.tile(total, 2) - sums[1:5]
    words = words.where("file is not null").withColumn("columns", F.lit(4)).unionByName(places, allowMissingColumns=True)

    def opened(rows: list[dict]) -> tuple[int, WordFile, np.ndarray, tuple[np.ndarray, ...]]:
        """The file that rows were sent back to, the counts of its words, and its bigrams."""
        number = rows[0]["file"]
        file = WordFile(f"{folder}/{names[number]}", next(r["good"] for r in rows if r["columns"] is None))
        counts = np.empty((4, len(file.words)), np.int64)
        counts[:, np.argsort(file.words)] = _received([r for r in rows if r["columns"] == 4], 4)
        known = is_known(file.words, counts)
        return number, file, np.where(known, counts, unknown[:, None]), file.bigrams(known)

    def send_bigrams(batches: Batches) -> Batches:
        rows = [row for batch in batches for row in batch.to_pylist()]
        if rows:
            number, file, _, (keys, _, which) = opened(rows)
            yield _sent(number, keys, np.array([np.bincount(which, w, len(keys)) for w in (None, file.good)]), tasks)

    def score(batches: Batches) -> Batches:
        rows = [row for batch in batches for row in batch.to_pylist()]
        if not rows:
            return
        _, file, counts, (keys, first, which) = opened(rows)
        pairs = [r for r in rows if r["columns"] == 2]
        pairs = _received(pairs, 2) if pairs else np.zeros((2, 0))
        columns = [file.documents["doc_id"].combine_chunks(), pa.array(file.sizes)]
        for model in (1, 0):
            own, last = counts[model][file.own[first]], counts[2 + model][file.last[first]]
            alone = (1 - UNIFORM_SHARE) * own / max(1, total[model]) + UNIFORM_SHARE / width
            chance = BIGRAM_SHARE * pairs[model] / np.maximum(1, last) + (1 - BIGRAM_SHARE) * alone
            losses = np.r_[0, np.cumsum(np.rint(-UNIT * np.log(chance)).astype(np.int64)[which])]
            means = (losses[file.ends] - losses[file.ends - file.sizes]) / np.maximum(1, file.sizes) / UNIT
            columns.append(pa.array(means, mask=file.sizes == 0))
        yield from pa.table(columns, ["doc_id", "n_words", "target_loss", "background_loss"]).to_batches()

    bigrams = words.repartitionById(*by_file).mapInArrow(send_bigrams, sent)
    bigrams = corpus_counts(bigrams, tasks, 2).withColumn("columns", F.lit(2))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    scored = words.unionByName(bigrams, allowMissingColumns=True).repartitionById(*by_file).mapInArrow(
        score, f"doc_id {doc_id}, n_words long, target_loss double, background_loss double"
    )
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def good_documents(labels: DataFrame) -> DataFrame:
    """The ``doc_id`` of every document labelled good and not toxic."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document reads like those labelled good."""
    target = good_documents(read_table(spark, folder, "labels"))
    return cross_entropy_difference(read_documents(spark, folder), target)
