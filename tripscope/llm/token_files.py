"""Write a corpus as token files, one wavelet matrix per shard, and read them back.

Documents are dealt out by ranges of their id, so the files in order hold the documents in
ascending order. A task sorts its range, tokenizes it and starts a new file whenever the
last one is full. Every attempt at a task writes files with names of their own, and the
table of files lists those of the attempt that succeeded; a lost executor leaves at most
files that nothing refers to.

Null texts count as empty: they have the end id alone. Documents without an id come first,
and repeated ids lie next to each other.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.llm.common import read_documents, stored
from tripscope.llm.wavelet import TokenFile, write_token_file
from tripscope.llm.word_tokens import TextTokens, slices
from tripscope.session import work_folder

#: Tokens after which a file ends; a longer document has a file of its own.
FILE_TOKENS = 1 << 22
#: Text bytes that one task sorts and tokenizes.
RANGE_BYTES = 1 << 26


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, file_tokens: int = FILE_TOKENS,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Write the documents' tokens below ``folder`` and return the table of files.

    ``tokenizer`` is the path of a tokenizer that drops white space; ``end_id`` follows
    each document. ``folder`` must be visible to all executors. The table has ``range`` and
    ``number``, which order the files, their ``path``, and how many ``documents`` and
    ``tokens`` each one holds.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextTokens(tokenizer)
        system, place = fs.FileSystem.from_uri(folder)
        system.create_dir(place, recursive=True)
        number, held, ids, parts, counts = 0, 0, [], [], []

        def file() -> pa.RecordBatch:
            path = f"{folder}/{uuid.uuid4().hex}.tokens"
            sizes = np.concatenate(counts)
            write_token_file(path, np.concatenate(parts), pa.table({"doc_id": pa.chunked_array(ids), "n_tokens": sizes}))
            row = [TaskContext.get().partitionId(), number, path, len(sizes), held]
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True))], schema)

        for batch in slices(batches, text=1):
            tokens, sizes = encoder.encode(batch.column(1))
            parts.append(np.insert(tokens, np.cumsum(sizes), end_id))
            ids.append(batch.column(0))
            counts.append(sizes + 1)
            held += len(parts[-1])
            if held >= file_tokens:
                yield file()
                number, held, ids, parts, counts = number + 1, 0, [], [], []
        if held:
            yield file()

    schema = pa.schema([("range", pa.int64()), ("number", pa.int64()), ("path", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())])
    total = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    order = [F.col(id_column), F.xxhash64(text_column)]
    ranged = docs.select(id_column, text_column).repartitionByRange(1 + total // RANGE_BYTES, *order)
    rows = ranged.sortWithinPartitions(*order).mapInArrow(write, "range long, number long, path string, documents long, tokens long")
    return stored(rows, "token-file-table")


def read_token_files(files: DataFrame, id_type: str = "long") -> DataFrame:
    """One row per document in the files: ``doc_id``, ``start`` (how many ids lie before it
    in all files), ``n_tokens``, and ``ids_crc32``, the checksum of its ids as little-endian
    unsigned 32-bit numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with TokenFile(row["path"]) as file:
                sizes = file.documents["n_tokens"].to_numpy()
                ids = memoryview(file.tokens().astype("<u4")).cast("B")
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
                found = file.documents.append_column("start", pa.array(row["before"] + ends - sizes))
                found = found.append_column("ids_crc32", pa.array(sums, pa.int64()))
                yield from found.select(["doc_id", "start", "n_tokens", "ids_crc32"]).combine_chunks().to_batches()

    earlier = Window.orderBy("range", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    spread = placed.repartition(max(1, files.count()))
    return spread.mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, folder: str, tokenizer: str = "$TOKENIZER_DIR/word_bpe_49k.json") -> DataFrame:
    """Write all documents as token files and report where each lies in them, as read back."""
    docs = read_documents(spark, folder)
    files = write_token_files(docs, work_folder(spark, "token-files"), tokenizer, end_id=1)
    return read_token_files(files, docs.schema["doc_id"].dataType.simpleString())
