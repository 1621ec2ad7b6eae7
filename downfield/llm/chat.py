"""Chat turns as training tokens: segments encoded apart, reserved ids spliced in, loss mask from prefix sums.

A turn becomes  <turn> role <text> text </turn>, where the three marks are reserved ids that
no encoded text can produce. Marks spelled out inside a role or text are escaped by a
backslash after their first character, so the rendered form can be read back too. The loss
mask covers the texts of the learned roles: +1 where one starts, -1 where it ends, summed up.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from downfield.llm.batches import Shared, name

MARKS = ("<turn>", "<text>", "</turn>")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LONG_BLANK = re.compile(r"(?<!\s)\s{100000}")  # the encoder's own splitting runs out of stack at about a million
_BARE = re.compile("|".join(rf"{m[0]}\\*{re.escape(m[1:])}" for m in MARKS))
_ESCAPED = re.compile("|".join(rf"{m[0]}\\+{re.escape(m[1:])}" for m in MARKS))


def escape(text: str) -> str:
    """Put one more backslash after the first character of every mark."""
    return _BARE.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


class ChatTemplate:
    """Encodes and reads back turns with the vocabulary of a rank file; picklable."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT):
        self.ranks, self.pattern, self.encoding, self.unsplit = ranks, pattern, None, None
        self.base = len(ranks.splitlines())  # ids from here on are reserved

    def __getstate__(self):
        return {**self.__dict__, "encoding": None, "unsplit": None}

    def _tokens(self) -> tiktoken.Encoding:
        if self.encoding is None:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, self.ranks.splitlines())}
            self.encoding = tiktoken.Encoding("chat", pat_str=self.pattern, mergeable_ranks=ranks,
                                              special_tokens={m: self.base + i for i, m in enumerate(MARKS)})
            self.unsplit = tiktoken.Encoding("piece", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        return self.encoding

    def encode(self, text: str) -> list[int]:
        text, encoding = escape(text), self._tokens()
        if not _LONG_BLANK.search(text):
            return encoding.encode_ordinary(text)
        return [i for piece in regex.finditer(self.pattern, text) for i in self.unsplit.encode_ordinary(piece[0])]

    def decode(self, ids) -> str:
        return self._tokens().decode_bytes(list(ids)).decode("utf-8")

    def format(self, roles: list[str], texts: list[str], learned: Iterable[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids and loss mask of many turns end to end, and the offsets of the turns."""
        segments, edges, lengths = [], [], []
        learned, at = set(learned), 0
        for role, text in zip(roles, texts):
            head = [self.base, *self.encode(role), self.base + 1]
            body = self.encode(text)
            if role in learned:
                edges.append((at + len(head), at + len(head) + len(body)))
            segments += [head, body, [self.base + 2]]
            lengths.append(len(head) + len(body) + 1)
            at += lengths[-1]
        ids = np.fromiter((i for s in segments for i in s), dtype=np.int32, count=at)
        steps = np.zeros(at + 1, dtype=np.int32)
        for start, end in edges:
            steps[start] += 1
            steps[end] -= 1
        return ids, np.cumsum(steps[:-1]) > 0, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]).astype(np.int32)

    def read(self, ids: np.ndarray, mask: np.ndarray) -> tuple[str, str, str, int]:
        """Role, text, text under the loss mask, and rendered length of one formatted turn."""
        split = int(np.flatnonzero(ids == self.base + 1)[0])
        return (unescape(self.decode(ids[1:split])), unescape(self.decode(ids[split + 1:-1])),
                unescape(self.decode(ids[mask])), len(self.decode(ids)))


def load_template(path: str | None = None, pattern: str = SPLIT) -> ChatTemplate:
    """Template for a rank file; by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR.

    Only the driver reads the file; the tasks get its content.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return ChatTemplate(f.read(), pattern)


def format_turns(turns: DataFrame, template: ChatTemplate, learned: Iterable[str] = ("assistant",),
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every row with its turn as ``token_ids`` and the ``loss_mask`` over them.

    The training example of a conversation is its rows' ids end to end, in turn order. Null
    roles and texts count as empty. Input columns named like a result column give way to it.
    """
    shared = Shared(turns.sparkSession, template)
    kept = [c for c in turns.columns if c.lower() not in {"token_ids", "loss_mask"}]
    source = turns.select(*[name(c) for c in kept],
                          *[F.coalesce(name(c).cast("string"), F.lit("")).alias(c + "_to_format") for c in (role_col, text_col)])
    schema = StructType([*source.schema.fields[:-2], StructField("token_ids", ArrayType(IntegerType())),
                         StructField("loss_mask", ArrayType(BooleanType()))])
    names, learned = schema.names, tuple(learned)

    def run(batches):
        for batch in batches:
            roles, texts = (batch.column(batch.num_columns - k).to_pylist() for k in (2, 1))
            ids, mask, offsets = shared.value.format(roles, texts, learned)
            lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(x)) for x in (ids, mask)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *lists], names=names)

    return source.mapInArrow(run, schema)


def read_turns(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Formatted rows read back: conversation, turn, role, text, text under the loss mask, rendered length."""
    shared = Shared(formatted.sparkSession, template)
    fields = ["role", "text", "loss_text", "formatted_chars"]

    def run(batches):
        for batch in batches:
            rows = []
            for ids, mask in zip(batch.column(2), batch.column(3)):
                rows.append(shared.value.read(ids.values.to_numpy(), ids_mask(mask)))
            columns = [pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 4, [pa.string()] * 3 + [pa.int64()])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=["conv_id", "turn", *fields])

    def ids_mask(mask):
        return mask.values.to_numpy(zero_copy_only=False)

    return formatted.select("conv_id", "turn", "token_ids", "loss_mask").mapInArrow(
        run, "conv_id long, turn long, role string, text string, loss_text string, formatted_chars long")


class _Digest:
    """Running digests of one conversation."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.loss = conv_id, hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, role: str, text: str, loss: str, chars: int) -> None:
        self.turns.update(f"{role}\n{text}\n".encode())
        self.loss.update(loss.encode())
        self.n_turns += 1
        self.loss_chars += len(loss)
        self.formatted_chars += chars

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(), "loss_chars": self.loss_chars,
                "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.formatted_chars}


def _digest_stream(batches):
    """One row per conversation from rows sorted by conversation and turn; holds no more than a batch."""
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    current = None
    for batch in batches:
        done = []
        for conv_id, _, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    done.append(current.row())
                current = _Digest(conv_id)
            current.add(*turn)
        yield pa.RecordBatch.from_pylist(done, schema=schema)
    if current is not None:
        yield pa.RecordBatch.from_pylist([current.row()], schema=schema)


def conversation_digests(conversations: DataFrame, template: ChatTemplate) -> DataFrame:
    """Formats conversations, reads them back and returns a digest of each, for comparing corpora.

    Columns: conv_id, n_turns, turns_sha256 (role, newline, text, newline per turn), loss_chars and
    loss_sha256 (the text a model would learn), formatted_chars. Rows with one turn number are
    ordered by role and text; rows without conv_id form one conversation. Texts are encoded
    before the shuffle and hashed as a sorted stream, so a conversation may have any length.
    """
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    read = read_turns(format_turns(turns, template), template)
    ordered = read.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_digest_stream, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                              "loss_sha256 string, formatted_chars long")
