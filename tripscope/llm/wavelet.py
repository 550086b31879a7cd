"""Token files: the documents of one shard as a wavelet matrix.

A shard's token ids lie in one file as bit-planes, the highest bit first. Behind each
plane the tokens with a 0 in it come before those with a 1, each in their old order, and
the next plane holds their next bit in that order. With counts of ones per block of 512
bits, the file answers without being unpacked: which token is at a place, how often a
token comes up in a span, and where it does. A token takes as many bits as the greatest
id, not 32.

Layout: the planes, then the compressed block counts and document table (Arrow), then a
JSON footer and its length in eight bytes.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyarrow import fs

BLOCK_BITS = 512
BLOCK_BYTES = BLOCK_BITS // 8


def _arrow_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def write_token_file(path: str, tokens: np.ndarray, documents: pa.Table) -> None:
    """Write the ids of a shard's documents, one after another, to a new file.

    ``documents`` has a row per document with ``n_tokens`` and any other columns.
    """
    system, place = fs.FileSystem.from_uri(path)
    width = max(1, int(tokens.max()).bit_length()) if len(tokens) else 1
    current = tokens.astype(np.uint16 if width <= 16 else np.uint32)
    zeros, counts = [], []
    with system.open_output_stream(place) as out:
        for bit in reversed(range(width)):
            ones = (current & current.dtype.type(1 << bit)) != 0
            packed = np.packbits(ones, bitorder="little")
            packed = np.pad(packed, (0, -len(packed) % BLOCK_BYTES))
            out.write(packed.tobytes())
            counts.append(np.bitwise_count(packed.view(np.uint64)).reshape(-1, 8).sum(axis=1, dtype=np.int64))
            low = np.compress(~ones, current)
            zeros.append(len(low))
            current = np.concatenate([low, np.compress(ones, current)])
        before = _arrow_bytes(pa.table({"ones": np.concatenate([np.cumsum(c) - c for c in counts])}))
        table = _arrow_bytes(documents)
        out.write(before)
        out.write(table)
        footer = {"tokens": len(tokens), "zeros": zeros, "counts": len(before), "documents": len(table)}
        text = json.dumps(footer).encode()
        out.write(text)
        out.write(len(text).to_bytes(8, "little"))


class TokenFile:
    """A token file opened for reading; a query reads only the blocks that it needs."""

    def __init__(self, path: str):
        system, place = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(place)
        size = self.file.size()
        length = int.from_bytes(self.file.read_at(8, size - 8), "little")
        footer = json.loads(self.file.read_at(length, size - 8 - length))
        self.length: int = footer["tokens"]
        self.zeros: list[int] = footer["zeros"]
        self.blocks = -(-self.length // BLOCK_BITS)
        at = len(self.zeros) * self.blocks * BLOCK_BYTES
        counts = self._table(at, footer["counts"])["ones"].to_numpy()
        self.before = counts.reshape(len(self.zeros), self.blocks)
        self.documents = self._table(at + footer["counts"], footer["documents"])

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *error) -> None:
        self.file.close()

    def _table(self, at: int, size: int) -> pa.Table:
        return pa.ipc.open_file(pa.BufferReader(self.file.read_at(size, at))).read_all()

    def _block(self, plane: int, block: int) -> int:
        at = (plane * self.blocks + block) * BLOCK_BYTES
        return int.from_bytes(self.file.read_at(BLOCK_BYTES, at), "little")

    def _ones(self, plane: int, at: int) -> tuple[int, int]:
        """How many ones lie before a place in a plane, and the bit there."""
        block, within = divmod(at, BLOCK_BITS)
        if block == self.blocks:
            return self.length - self.zeros[plane], 0
        bits = self._block(plane, block)
        return int(self.before[plane][block]) + (bits & ((1 << within) - 1)).bit_count(), bits >> within & 1

    def token(self, at: int) -> int:
        """The token at a place of the shard."""
        if not 0 <= at < self.length:
            raise IndexError(f"no token {at} in {self.length}")
        found = 0
        for plane, zeros in enumerate(self.zeros):
            ones, bit = self._ones(plane, at)
            found = 2 * found + bit
            at = zeros + ones if bit else at - ones
        return found

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        """Where the token's occurrences from start to stop lie behind the last plane."""
        if token >> len(self.zeros):
            return 0, 0
        for plane, zeros in enumerate(self.zeros):
            low, high = self._ones(plane, start)[0], self._ones(plane, stop)[0]
            if token >> (len(self.zeros) - 1 - plane) & 1:
                start, stop = zeros + low, zeros + high
            else:
                start, stop = start - low, stop - high
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often a token comes up from start to stop (the whole shard if not given)."""
        low, high = self._range(token, start, self.length if stop is None else stop)
        return high - low

    def place(self, token: int, number: int) -> int:
        """The place of a token's occurrence with this number, counted from 0."""
        low, high = self._range(token, 0, self.length)
        if not 0 <= number < high - low:
            raise IndexError(f"token {token} has {high - low} occurrences")
        at = low + number
        for plane in reversed(range(len(self.zeros))):
            bit = token >> (len(self.zeros) - 1 - plane) & 1
            at = self._select(plane, bit, at - self.zeros[plane] if bit else at)
        return at

    def _select(self, plane: int, bit: int, number: int) -> int:
        """The place in a plane of its 0 or 1 with this number."""
        ones = self.before[plane]
        before = ones if bit else np.arange(self.blocks) * BLOCK_BITS - ones
        block = int(np.searchsorted(before, number, side="right")) - 1
        bits = self._block(plane, block)
        if not bit:
            bits = ~bits & ((1 << BLOCK_BITS) - 1)
        for _ in range(number - int(before[block])):
            bits &= bits - 1
        return block * BLOCK_BITS + (bits & -bits).bit_length() - 1

    def tokens(self) -> np.ndarray:
        """All tokens of the shard in order, from one pass over each plane."""
        kind = np.uint16 if len(self.zeros) <= 16 else np.uint32
        found = np.zeros(self.length, kind)
        for plane in reversed(range(len(self.zeros))):
            size = self.blocks * BLOCK_BYTES
            packed = np.frombuffer(self.file.read_at(size, plane * size), np.uint8)
            ones = np.unpackbits(packed, count=self.length, bitorder="little").view(bool)
            zeros = self.zeros[plane]
            above = np.empty_like(found)
            above[np.flatnonzero(~ones)] = found[:zeros]
            above[np.flatnonzero(ones)] = found[zeros:] | kind(1 << (len(self.zeros) - 1 - plane))
            found = above
        return found
