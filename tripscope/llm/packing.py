"""Pack tokenized documents into training sequences of a fixed length.

Documents are cut into pieces no longer than a sequence, and the pieces are placed
first-fit decreasing: the longest first, each into the first sequence with room for
it. A tournament tree over the free room of all sequences finds that one in
logarithmic time. Each random group of documents is packed on its own, in its own
task; with thousands of sequences in a group, the few that stay part empty matter
little.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.common import free_name, read_documents, stored

SEQUENCE_TOKENS = 4096
#: Text bytes whose pieces are packed together: about 4,000 sequences.
GROUP_BYTES = 1 << 26
#: Token ids kept in memory for words seen before.
WORDS_KEPT = 1 << 19
#: The first character behind the Latin letters.
LATIN_END = 0x250
#: What keeps a word from being cut into runs of letters, digits and other signs: an apostrophe
#: or special token may cross them, and some numerals and signs are told apart differently.
AWKWARD = re.compile("['<\\s\u00b2\u00b3\u00b9\u00bc-\u00be]|[^\x00-\u024f]")
#: Signs that often end a word and are cut off from it.
ENDS = frozenset(".,;:!?")
RUNS = re.compile("[^\\W\\d_]+|\\d|[\\W_]+")

_loaded: dict[str, object] = {}


def load_tokenizer(path: str):
    """The tokenizer in a local file, read once in each Python process."""
    from tokenizers import Tokenizer

    if path not in _loaded:
        _loaded[path] = Tokenizer.from_file(path)
    return _loaded[path]


_id = attrgetter("id")


def _packed(ids) -> bytes:
    return array("I", ids).tobytes()


class WordTokens(dict):
    """Token ids by word, for a BPE tokenizer with word ends that lowers case and
    drops white space.

    Such a tokenizer gives a text the ids of its space-separated words, one after
    another. Most words come up again and again, and a new one of Latin letters
    alone can go straight to the BPE model, past the steps that find letters.

    When half of ``WORDS_KEPT`` words are held, they become the earlier ones, from which
    words that come up again are taken over. So frequent words are never tokenized anew.
    """

    def __init__(self, path: str):
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.earlier: dict[str, bytes] = {}
        self.tokenizer = load_tokenizer(path)
        self.model = self.tokenizer.model
        to_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        letters = {x for c in range(128, LATIN_END) for x in chr(c).lower() if x.isalpha()}
        self.bytes = {ord(x): to_bytes(x)[0][0] for x in letters}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORDS_KEPT // 2:
            self.earlier = dict(self)
            self.clear()
        found = self.earlier.pop(word, None)
        self[word] = found = self._tokens(word) if found is None else found
        return found

    def _tokens(self, word: str) -> bytes:
        if word.isalpha() and (lower := word.lower()).isascii():
            return _packed(map(_id, self.model.tokenize(word))) if word == lower else self[lower]
        if word[-1:] in ENDS and (start := word[:-1]).isalpha() and start.isascii():
            return self[start.lower()] + self[word[-1]]
        if ord(max(word, default=" ")) >= LATIN_END:
            return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if word.isalpha() and lower.isalpha():
            return _packed(map(_id, self.model.tokenize(lower.translate(self.bytes))))
        if not AWKWARD.search(word.lower()) and len(runs := RUNS.findall(word)) > 1:
            return b"".join(map(self.__getitem__, runs))
        return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        """The text's ids as unsigned 32-bit numbers in the machine's (little-endian) order."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def word_tokens(path: str) -> WordTokens:
    """The words of a tokenizer file, kept from task to task in each Python process."""
    return WordTokens(os.path.expandvars(path))


def tokenized_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, length: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """The pieces of every document: ``doc_id``, ``start``, ``length``, ``doc_tokens``
    and the token ``ids`` (little-endian unsigned 32-bit numbers).

    ``tokenizer`` is the path of a tokenizer that drops white space. ``end_id``
    follows each document, so a null or empty text is one piece of one token. All
    pieces but a document's last fill a sequence.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(tokenizer)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = words.encode(text.as_py() or "") + end
                for at in range(0, len(ids), 4 * length):
                    part = ids[at : at + 4 * length]
                    rows.append((doc_id.as_py(), at // 4, len(part) // 4, len(ids) // 4, part))
                held += len(ids)
                if held > 1 << 24:
                    yield _batch(rows, batch.schema.field(0).type)
                    rows, held = [], 0
            if rows:
                yield _batch(rows, batch.schema.field(0).type)

    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary"
    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(pieces, schema)


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type, pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length, the number of its bin and its place there.

    The tree's leaves are bins, and each inner node holds the most room that any bin
    below it has. From the root, the way leads left wherever a bin there has room.
    """
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    free = [room] * (2 * leaves)
    bins, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        size, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins[item], places[item] = node - leaves, room - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, places


def pack(pieces: DataFrame, groups: int, length: int = SEQUENCE_TOKENS, seed: int = 1) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each one lies.

    Needs ``doc_id``, ``start`` and ``length``, at most ``length`` each; other
    columns come along. Pieces go to ``groups`` random groups by a hash, and each
    group is packed on its own.
    """
    group = F.pmod(F.xxhash64(F.lit(seed), *pieces.columns), F.lit(max(1, groups)))

    def packed(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        bins, places = first_fit_decreasing(rows["length"].to_numpy(), length)
        sequences = (rows["group of pieces"].to_numpy() << 32) + bins
        rows = rows.drop_columns(["group of pieces"])
        return rows.append_column("sequence_id", pa.array(sequences)).append_column("offset", pa.array(places))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    grouped = pieces.withColumn("group of pieces", group).groupBy("group of pieces")
    return grouped.applyInArrow(packed, f"{schema}, sequence_id long, offset long")


def packed_tokens(pieces: DataFrame, groups: int, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pack`` for pieces that carry their token ``ids``.

    Only the lengths go through the packing; their places are then joined to the stored pieces.
    """
    name = free_name("piece", pieces.columns)
    numbered = stored(pieces.withColumn(name, F.monotonically_increasing_id()), "token-pieces")
    places = pack(numbered.select(name, "doc_id", "start", "length"), groups, length)
    return numbered.join(places.select(name, "sequence_id", "offset"), name).drop(name)


def group_count(docs: DataFrame, text_column: str = "text") -> int:
    """How many groups of about ``GROUP_BYTES`` of text the documents make."""
    total = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    return 1 + total // GROUP_BYTES


def packed_documents(spark: SparkSession, folder: str, tokenizer: str = "$TOKENIZER_DIR/word_bpe_49k.json") -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    docs = read_documents(spark, folder)
    pieces = tokenized_pieces(docs, tokenizer, end_id=2)
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(digests, group_count(docs))
