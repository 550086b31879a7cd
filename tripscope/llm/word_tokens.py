"""Tokenize whole batches of texts by their distinct words.

A tokenizer that drops white space gives a text the ids of its words, one after another.
So a batch is cut into words by Arrow, every distinct word is looked up once, and the ids
of all texts are put together by array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripscope.llm.packing import word_tokens

#: Bytes of text that are tokenized at once.
TEXT_BYTES = 1 << 23


def slices(batches: Iterator[pa.RecordBatch], text: int, most: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches in parts whose column number ``text`` holds about ``most`` bytes at most.

    A longer text is a part of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(at, end - at)
            at = end


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of all spans, one span after another."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class TextTokens:
    """Token ids of texts by the tokenizer in a local file (environment variables are filled in)."""

    def __init__(self, path: str):
        self.words = word_tokens(path)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts (null: none), and how many belong to each text."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        counts = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        found = words.flatten().dictionary_encode()
        if not len(found):
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        ids = list(map(self.words.__getitem__, found.dictionary.to_numpy(zero_copy_only=False)))
        flat = pa.array(ids, pa.large_binary()).take(found.indices)
        offsets = np.frombuffer(flat.buffers()[1], np.int64, len(flat) + 1) // 4
        ends = offsets[np.cumsum(counts)]
        return np.frombuffer(flat.buffers()[2], "<u4", offsets[-1]), np.diff(ends, prepend=0)
