"""Benchmark passages in training documents, found by Wu-Manber search over words.

Every run of ``window`` consecutive benchmark words is a pattern. A table of word pairs
says how far the search may jump: a pair that ends no pattern skips as many words as its
last place in any pattern allows, an unknown pair almost a whole window. Where a pair ends
a pattern, the hash of the window selects the candidates and a direct comparison confirms
them. Benchmark texts are shared with the tasks in blocks of bounded size, and every
document is searched for every block, so a benchmark of any size is covered.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField

from downfield.llm.batches import annotate, keep_texts, name, words

BLOCK_WORDS = 250_000

FIELDS = [
    StructField("n_words", LongType()),
    StructField("n_hit", LongType()),
    StructField("hit_items", ArrayType(StringType())),
    StructField("contaminated", BooleanType()),
]


class WindowSearch:
    """Finds windows of equal length in a list of words."""

    def __init__(self, length: int, places: list[tuple[list[bytes], int, str | None]]):
        """``places``: item words, first word of a window in them, and item id."""
        self.length = length
        self.block = min(2, length)
        self.jump = length - self.block + 1
        self.shift: dict = {}
        self.buckets: dict[int, list] = {}
        for item, at, label in places:
            window = item[at:at + length]
            bucket = self.buckets.setdefault(hash(tuple(window)), [])
            for known, labels in bucket:
                if known == window:
                    labels.add(label)
                    break
            else:
                bucket.append((window, {label}))
            for end in range(self.block, length + 1):
                pair = tuple(window[end - self.block:end])
                self.shift[pair] = min(self.shift.get(pair, self.jump), length - end)

    def find(self, text: list[bytes]) -> Iterator[tuple[int, set]]:
        """End of each matching window, ascending, with the ids of the items that hold it."""
        length, block, jump, shift = self.length, self.block, self.jump, self.shift.get
        end, n = length, len(text)
        while end <= n:
            step = shift(tuple(text[end - block:end]), jump)
            if step:
                end += step
                continue
            window = text[end - length:end]
            for known, labels in self.buckets.get(hash(tuple(window)), ()):
                if known == window:
                    yield end, labels
            end += 1


def searches(items: Iterable[tuple[str | None, list[bytes]]], window: int) -> list[WindowSearch]:
    """One search per window length: items shorter than ``window`` words are one window each."""
    places: dict[int, list] = {}
    for label, item in items:
        if item:
            length = min(window, len(item))
            places.setdefault(length, []).extend((item, at, label) for at in range(len(item) - length + 1))
    return [WindowSearch(length, found) for length, found in sorted(places.items())]


def covered(spans: list[tuple[int, int]]) -> int:
    """Words inside any of the spans."""
    total, reached = 0, 0
    for start, end in sorted(spans):
        total += max(0, end - max(start, reached))
        reached = max(reached, end)
    return total


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, block_words: int) -> list:
    """Broadcast blocks of (item id, words), compressed, each of about ``block_words`` words."""
    sc = benchmark.sparkSession.sparkContext
    blocks, held, size = [], [], 0
    rows = benchmark.select(name(id_col).cast("string"), name(text_col).cast("string")).toLocalIterator()
    for label, text in rows:
        item = words(text.encode("utf-8", "replace") if text else None)
        if item:
            held.append((label, zlib.compress(b" ".join(item))))
            size += len(item)
        if size >= block_words:
            blocks.append(sc.broadcast(held))
            held, size = [], 0
    if held:
        blocks.append(sc.broadcast(held))
    return blocks


def _judge(benchmark: DataFrame, id_col: str, text_col: str, window: int, share: float, block_words: int):
    blocks = _blocks(benchmark, id_col, text_col, block_words)

    def load(block):
        return searches(((label, zlib.decompress(item).split()) for label, item in block.value), window)

    def start():
        only = load(blocks[0]) if len(blocks) == 1 else None

        def judge(texts):
            split = [words(t) for t in texts] if len(blocks) > 1 else None
            spans: list[list] = [[] for _ in texts]
            items: list[set] = [set() for _ in texts]
            sizes = [0] * len(texts)
            for block in blocks or [None]:
                found = only if only is not None else load(block) if block else []
                for k, text in enumerate(texts):
                    text = split[k] if split else words(text)
                    sizes[k] = len(text)
                    for search in found:
                        for end, labels in search.find(text):
                            spans[k].append((end - search.length, end))
                            items[k].update(labels)
            hit = [covered(s) for s in spans]
            return [sizes, hit, [sorted(x for x in s if x is not None) for s in items],
                    [h > 0 and h / n >= share for h, n in zip(hit, sizes)]]

        return judge

    return start


def mark_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                        item_text_col: str = "text", window: int = 13, share: float = 0.05,
                        block_words: int = BLOCK_WORDS, keep: list[str] | None = None) -> DataFrame:
    """Each document with its word count, the words inside benchmark windows, and the items they come from.

    ``contaminated`` is true where at least ``share`` of the words (and at least one) are hit.
    A null or wordless text has no words and is clean; an empty benchmark leaves every
    document clean; repeated items count once; an item without id marks words but is not listed.
    Input columns named like a result column give way to it.
    """
    return annotate(docs, text_col, FIELDS,
                    _judge(benchmark, item_id_col, item_text_col, window, share, block_words), keep)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                      item_text_col: str = "text", window: int = 13, share: float = 0.05,
                      block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents that :func:`mark_benchmark_text` finds clean, with their own columns."""
    judge = _judge(benchmark, item_id_col, item_text_col, window, share, block_words)

    def start():
        inner = judge()
        return lambda texts: [not bad for bad in inner(texts)[-1]]

    return keep_texts(docs, text_col, start)


def benchmark_overlap(spark, data_dir: str) -> DataFrame:
    """Per document: words, hit words, number and digest of the benchmark items found, and the verdict."""
    marked = mark_benchmark_text(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                 spark.read.parquet(f"{data_dir}/benchmark.parquet"), keep=["doc_id"])
    return marked.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), "contaminated")
