"""Near-duplicate documents by SimHash and a self-join of binary tries.

Every text gets a 64-bit fingerprint in which similar texts differ in few bits.
Documents link when their fingerprints differ in at most ``max_bits`` bits, and
linked documents form one component.

The join walks a binary trie of the fingerprints against itself: it visits pairs
of nodes on one level together, adds one differing bit whenever the pair takes
different branches, and drops the pair as soon as the sum exceeds the budget. To
spread the walk over many tasks, the 64 bits are cut into ``max_bits + 2`` blocks.
Two fingerprints in reach of each other agree on at least two whole blocks, so
each choice of two blocks gives a set of small, independent tries (those that
agree on the two blocks), and together the choices find every link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.common import read_documents, stored
from tripscope.llm.components import connected_components

BITS = 64
#: Node pairs walked at once; more are split and walked one part after another.
PAIRS_AT_ONCE = 1 << 21


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of one text, unsigned; 0 for a text without words.

    A-Z count as a-z. A shingle is ``shingle_words`` words joined by a space, or
    all words of a shorter text; repeated shingles count each time. A bit is set
    if it is set in over half of the shingles' XXH64 hashes (seed 42).
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text, shingle_words: int = 3):
    """The SimHash of a text column as a (signed) long; null texts have 0."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = [simhash(x, shingle_words) for x in texts.cast(pa.large_binary()).to_pylist()]
        return pa.array(np.array(values, dtype=np.uint64).view(np.int64))

    return fingerprints(text)


def _lowest_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For n items and the links a-b, the lowest item that each one reaches."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def trie_links(values: np.ndarray, groups: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk each group's trie against itself; positions of linked values.

    ``values`` are unsigned, distinct within a group and sorted by group and
    value, so a trie node is a range of positions. Where the links within a group
    are many, only enough of them are returned to keep the group's components.
    """
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    ends = np.r_[starts[1:], len(values)]
    many = ends - starts > 1
    starts, ends = starts[many], ends[many]
    ones: dict[int, np.ndarray] = {}

    def middle(lo: np.ndarray, hi: np.ndarray, bit: int) -> np.ndarray:
        """Where the node lo..hi goes over from 0 to 1 in the given bit."""
        if bit not in ones:
            bits = (values >> np.uint64(bit)) & np.uint64(1)
            ones[bit] = np.r_[0, np.cumsum(bits, dtype=np.int64)]
        return hi - (ones[bit][hi] - ones[bit][lo])

    linked_a, linked_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    zeros = np.zeros(len(starts), np.int8)
    todo = [(BITS - 1, starts, ends, starts, ends, zeros)]
    while todo:
        bit, a0, a1, b0, b1, diff = todo.pop()
        if bit < 0:
            linked_a.append(a0)
            linked_b.append(b0)
            if sum(map(len, linked_a)) > 4 * PAIRS_AT_ONCE:
                a, b = np.concatenate(linked_a), np.concatenate(linked_b)
                label = _lowest_labels(len(values), a, b)
                rest = np.flatnonzero(label != np.arange(len(values)))
                linked_a, linked_b = [rest], [label[rest]]
            continue
        if len(a0) > PAIRS_AT_ONCE:
            half = len(a0) // 2
            todo.append((bit, a0[half:], a1[half:], b0[half:], b1[half:], diff[half:]))
            todo.append((bit, a0[:half], a1[:half], b0[:half], b1[:half], diff[:half]))
            continue
        am, bm = middle(a0, a1, bit), middle(b0, b1, bit)
        apart = a0 != b0
        parts = [
            (a0, am, b0, bm, diff),
            (am, a1, bm, b1, diff),
            (a0, am, bm, b1, diff + np.int8(1)),
            (am[apart], a1[apart], b0[apart], bm[apart], diff[apart] + np.int8(1)),
        ]
        a0, a1, b0, b1, diff = (np.concatenate(x) for x in zip(*parts, strict=True))
        keep = (a1 > a0) & (b1 > b0) & (diff <= max_bits) & ((a0 != b0) | (a1 - a0 > 1))
        if keep.any():
            todo.append((bit - 1, a0[keep], a1[keep], b0[keep], b1[keep], diff[keep]))
    return np.concatenate(linked_a), np.concatenate(linked_b)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group numbers and values of the sorted input, cut only between groups."""
    kept_keys: list[np.ndarray] = []
    kept_values: list[np.ndarray] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
        values = batch.column(2).to_numpy().view(np.uint64)
        change = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))
        if kept_keys and (keys[:, 0] != kept_keys[-1][:, -1]).any():
            change = np.r_[-1, change]
        if len(change) and sum(map(len, kept_values)) + change[-1] + 1 > 0:
            cut = change[-1] + 1
            yield _numbered(kept_keys + [keys[:, :cut]], kept_values + [values[:cut]])
            kept_keys, kept_values = [], []
            keys, values = keys[:, cut:], values[cut:]
        kept_keys.append(keys)
        kept_values.append(values)
    if kept_keys:
        yield _numbered(kept_keys, kept_values)


def _numbered(keys: list[np.ndarray], values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, value = np.concatenate(keys, axis=1), np.concatenate(values)
    group = np.r_[0, np.cumsum((key[:, 1:] != key[:, :-1]).any(axis=0))]
    order = np.lexsort((value, group))
    return group[order], value[order]


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints at most ``max_bits`` apart.

    ``fingerprints`` has one row per distinct value in column ``fingerprint``. The
    links connect all fingerprints that reach each other; where many lie close
    together, not every single pair is listed.
    """
    blocks = np.array_split(np.arange(BITS), max_bits + 2)
    masks = [sum(1 << int(i) for i in [*x, *y]) for x, y in combinations(blocks, 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    value = F.col("fingerprint")
    keys = F.explode(
        F.array(*[F.struct(F.lit(i).alias("part"), value.bitwiseAND(F.lit(m).cast("long")).alias("agreed")) for i, m in enumerate(signed)])
    )

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups, values in _whole_groups(batches):
            a, b = trie_links(values, groups, max_bits)
            label = _lowest_labels(len(values), a, b)
            linked = np.flatnonzero(label != np.arange(len(values)))
            found = values.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[linked]), pa.array(found[label[linked]])], ["a", "b"])

    return (
        fingerprints.select(keys.alias("k"), value)
        .select("k.part", "k.agreed", "fingerprint")
        .repartition("part", "agreed")
        .sortWithinPartitions("part", "agreed")
        .mapInArrow(walk, "a long, b long")
        .distinct()
    )


def fingerprint_groups(marked: DataFrame, id_column: str = "doc_id", max_bits: int = 2) -> DataFrame:
    """One row per distinct ``fingerprint`` of the stored table ``marked``.

    ``chosen`` is one fingerprint of the component (the same for all its members)
    and ``component_id`` the smallest id in it, null if no member has an id.
    """
    ids = stored(marked.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")), "distinct-fingerprints")
    linked = connected_components(fingerprint_links(ids.select("fingerprint"), max_bits))
    linked = linked.withColumnRenamed("vertex", "fingerprint")
    grouped = stored(
        ids.join(linked, "fingerprint", "left").select(
            "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("chosen"),
            F.col("component").isNotNull().alias("linked"),
        ),
        "fingerprint-groups",
    )
    firsts = grouped.where("linked").groupBy("chosen").agg(F.min("first_id").alias("component_first"))
    return grouped.join(firsts, "chosen", "left").select(
        "fingerprint", "chosen", F.when(F.col("linked"), F.col("component_first")).otherwise(F.col("first_id")).alias("component_id")
    )


def near_duplicate_components(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """The id of every row with ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id among all documents that the document
    reaches over links, itself included; null if none of them has an id. Texts that
    are null or have no words have fingerprint 0 and link like any other. Repeated
    rows stay, other columns are ignored, and an empty table gives an empty result.
    """
    marked = docs.select(id_column, fingerprint_column(F.col(text_column), shingle_words).alias("fingerprint"))
    marked = stored(marked, "fingerprints")
    groups = stored(fingerprint_groups(marked, id_column, max_bits).drop("chosen"), "component-ids")
    return marked.join(groups, "fingerprint", "left").select(id_column, "fingerprint", "component_id")


def one_of_each_component(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates.

    The row with the smallest id stays; one without an id stays only if no member
    has one. Of several rows with that id, one stays. Columns are unchanged.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    id_name, text_name = names[docs.columns.index(id_column)], names[docs.columns.index(text_column)]
    marked = (
        docs.toDF(*names)
        .withColumn("fingerprint", fingerprint_column(F.col(text_name), shingle_words))
        .withColumn("row", F.monotonically_increasing_id())
    )
    marked = stored(marked, "fingerprints")
    groups = stored(fingerprint_groups(marked, id_name, max_bits).drop("component_id"), "component-ids")
    rows = marked.select("row", F.col(id_name).alias("id"), "fingerprint").join(groups, "fingerprint")
    order = F.struct(F.col("id").isNull(), F.col("id"), F.col("row"))
    first = rows.groupBy("chosen").agg(F.min_by("row", order).alias("row"))
    dropped = stored(rows.select("row").join(first.select("row"), "row", "left_anti"), "dropped-copies")
    return marked.join(dropped, "row", "left_anti").select(*names).toDF(*docs.columns)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 2 bits apart."""
    found = near_duplicate_components(read_documents(spark, folder))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
