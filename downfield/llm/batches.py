"""Arrow helpers shared by the operators that read whole texts in Python tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SPACE = 0x20
PIECE = 1_000  # texts that are Python objects at a time


def _word_table() -> bytes:
    """Byte map for word splitting: A-Z to lower case; digits, letters and non-ASCII bytes stay; the rest is a space."""
    table = bytearray([SPACE] * 256)
    for b in range(256):
        c = chr(b)
        if b >= 0x80 or "0" <= c <= "9" or "a" <= c <= "z":
            table[b] = b
        elif "A" <= c <= "Z":
            table[b] = b + 32
    return bytes(table)


WORD_TABLE = _word_table()


def words(text: bytes | None) -> list[bytes]:
    """Runs of digits, ASCII letters (lower-cased) and non-ASCII characters of a UTF-8 text; null has none."""
    return text.translate(WORD_TABLE).split() if text else []


class Shared:
    """A value broadcast as bytes that carry its class, so that workers need no copy of this package; loaded once per task.

    Its arrays travel beside these bytes and are never copied as a whole.
    """

    def __init__(self, spark: SparkSession, value):
        arrays: list[pickle.PickleBuffer] = []
        packed = cloudpickle.dumps(value, protocol=5, buffer_callback=arrays.append)
        self.packed = spark.sparkContext.broadcast((packed, arrays))

    @cached_property
    def value(self):
        packed, arrays = self.packed.value
        return pickle.loads(packed, buffers=arrays)


def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, at most ``PIECE`` at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, PIECE):
            yield batch.slice(at, PIECE)


def name(column: str) -> Column:
    """Column by its exact name, whatever characters the name holds."""
    return F.col("`" + column.replace("`", "``") + "`")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def annotate(df: DataFrame, text_col: str, fields: Sequence[StructField],
             start: Callable[[], Callable[[list], Sequence]], keep: Iterable[str] | None = None) -> DataFrame:
    """``df`` with columns computed from each whole text.

    ``start`` is called once per task and returns a function from the texts of a batch
    (bytes or None) to one list or Arrow array per field. ``keep`` names the input columns
    to return (all by default); one named like a new field gives way to it.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    text = free_name(df, "text_bytes")
    source = df.select(*[name(c) for c in kept], name(text_col).cast("string").cast("binary").alias(text))
    schema = StructType([*source.schema.fields[:-1], *fields])
    labels = schema.names

    def run(batches):
        compute = start()
        for batch in pieces(batches):
            made = compute(batch.column(batch.num_columns - 1).to_pylist())
            columns = [*batch.columns[:-1], *(x if isinstance(x, pa.Array) else pa.array(x, type=t) for x, t in zip(made, types))]
            yield pa.RecordBatch.from_arrays(columns, names=labels)

    from pyspark.sql.pandas.types import to_arrow_type

    types = [to_arrow_type(f.dataType) for f in fields]
    return source.mapInArrow(run, schema)


def keep_texts(df: DataFrame, text_col: str, start: Callable[[], Callable[[list], Sequence[bool]]]) -> DataFrame:
    """The rows of ``df``, with its own columns, whose whole text passes a test made once per task by ``start``."""
    at = df.columns.index(text_col)

    def run(batches):
        passes = start()
        for batch in pieces(batches):
            texts = batch.column(at).cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array(passes(texts), type=pa.bool_()))

    return df.mapInArrow(run, df.schema)
