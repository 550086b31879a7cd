"""Format conversations for training, with a loss mask aligned by token offsets.

A conversation is rendered as one text, in which control tokens mark each turn, and is
encoded once. The encoder reports where in the text every token lies. Binary search finds
the turn that a token belongs to, and the mask marks the tokens of assistant texts.

Turns cannot forge control tokens: a backslash goes between ``<`` and ``|`` wherever a
text has them together, and one more where it has backslashes there already. Taking one
away again restores the text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.session import use_utc

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"

_loaded: dict[str, object] = {}


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def chat_tokenizer(path: str):
    """A byte-level tokenizer from a local file with the template's control tokens."""
    from tokenizers import AddedToken, Tokenizer
    from tokenizers.processors import ByteLevel

    path = os.path.expandvars(path)
    if path not in _loaded:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.add_special_tokens([AddedToken(t, normalized=False) for t in (TURN, TEXT, END)])
        tokenizer.post_processor = ByteLevel(trim_offsets=False)  # a token's span keeps its leading space
        _loaded[path] = tokenizer
    return _loaded[path]


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation of (role, text), and where the learned texts lie in it."""
    parts, learned, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED_ROLE:
            learned.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), learned


def loss_mask(offsets: list[tuple[int, int]], learned: list[tuple[int, int]]) -> np.ndarray:
    """True for each token that begins inside one of the sorted spans."""
    begins = np.array([o[0] for o in offsets], dtype=np.int64)
    starts = np.array([s[0] for s in learned], dtype=np.int64)
    ends = np.array([s[1] for s in learned] + [0], dtype=np.int64)
    return begins < ends[np.searchsorted(starts, begins, side="right") - 1]


def format_conversations(turns: DataFrame, tokenizer: str = "$TOKENIZER_DIR/byte_bpe_50k.json") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` text, token ``ids`` and ``mask``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Rows are put in order by turn (null first), then role and text. Repeated rows stay, a
    null role or text is empty, and rows without a conv_id form one conversation.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("said"))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chat_tokenizer(tokenizer)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rendered = [render([(x["role"], x["text"]) for x in c]) for c in part.column(1).to_pylist()]
                texts = [text for text, _ in rendered]
                encoded = [encoder.encode(text, add_special_tokens=False) for text in texts]
                masks = [loss_mask(e.offsets, learned).tolist() for e, (_, learned) in zip(encoded, rendered, strict=True)]
                columns = [pa.array(texts), pa.array([e.ids for e in encoded], pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["conv_id", "formatted", "ids", "mask"])

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(formatted, f"conv_id {id_type}, formatted string, ids array<int>, mask array<boolean>")


def read_back(formatted: DataFrame, tokenizer: str = "$TOKENIZER_DIR/byte_bpe_50k.json") -> DataFrame:
    """Decode formatted conversations: ``conv_id``, ``turns``, the ``learned`` text and
    ``formatted_chars``.

    ``turns`` are structs of role and text. ``learned`` is what the mask covers, unescaped.
    ``formatted_chars`` is the length of the formatted text.
    """

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chat_tokenizer(tokenizer)
        turn, text, end = (encoder.token_to_id(t) for t in (TURN, TEXT, END))

        def plain(ids: np.ndarray) -> str:
            return unescape(encoder.decode(ids.tolist(), skip_special_tokens=False))

        for batch in batches:
            all_turns, all_learned = [], []
            for ids, mask in zip(batch.column("ids"), batch.column("mask"), strict=True):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                marks = zip(*(np.flatnonzero(ids == t).tolist() for t in (turn, text, end)), strict=True)
                turns, learned = [], []
                for a, b, c in marks:
                    turns.append({"role": plain(ids[a + 1 : b]), "text": plain(ids[b + 1 : c])})
                    learned.append(plain(ids[a:c][mask[a:c]]))
                all_turns.append(turns)
                all_learned.append("".join(learned))
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(all_turns, kind), pa.array(all_learned, pa.string()), batch.column(3)],
                ["conv_id", "turns", "learned", "formatted_chars"],
            )

    id_type = formatted.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, turns array<struct<role:string,text:string>>, learned string, formatted_chars long"
    length = F.length("formatted").cast("long").alias("formatted_chars")
    return formatted.select("conv_id", "ids", "mask", length).mapInArrow(decoded, schema)


def conversation_digests(turns: DataFrame, tokenizer: str = "$TOKENIZER_DIR/byte_bpe_50k.json") -> DataFrame:
    """What training reads from each formatted conversation: its turns and learned text."""
    formatted = format_conversations(turns, tokenizer)
    decoded = read_back(formatted, tokenizer)
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return decoded.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def read_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The ``conversations`` table under ``folder``."""
    use_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/conversations.parquet")
