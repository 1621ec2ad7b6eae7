"""Spelling variants: words one letter apart, found in a trie that is a table of nodes.

All words form one trie. The id of a node is a sum over the letters above it, so the node that a
path reaches without one of its letters follows from the sums before and behind that letter, with
no step between. A word walks once over each of its letters. Where it arrives at the end of another
word, that word lacks one letter; where two words arrive after they left out the same place, they differ in
that letter. Joins find both, and only words that meet at a node are ever compared: at most one for
each letter of the alphabet and place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.llm.batches import name
from downfield.session import reliable_checkpoint

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST = 7
LEAST = 2
RATIO = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_FACTOR = 0x9E3779B97F4A7C15  # odd, so that its powers never vanish
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def count_words(docs: DataFrame, text_col: str = "text", shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """Words (word, n) of at least ``shortest`` letters that occur ``least`` times or more; only A-Z become lower case."""
    found = F.regexp_extract_all(name(text_col).cast("string"), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    counts = docs.select(F.explode(found).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return counts.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def shorter_paths(words: DataFrame) -> DataFrame:
    """Nodes that the path of each word (id, word) reaches without one letter: (id, place, node, first).

    Place 0 stands for the whole word. ``first`` is false for a letter equal to the one before it,
    which leaves the same letters when left out.
    """

    def run(batches):
        powers = np.ones(1, np.uint64)
        for batch in batches:
            ids, places, nodes, firsts = [], [], [], []
            for key, word in zip(*[c.to_pylist() for c in batch.columns]):
                codes = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
                size = len(codes)
                if size > len(powers):
                    powers = np.cumprod(np.full(2 * size, _FACTOR, np.uint64))
                mixed = (codes + np.uint64(1)) * _MIX
                mixed ^= mixed >> np.uint64(32)
                here = mixed * powers[:size]
                moved = np.append(mixed[1:] * powers[:size - 1], np.uint64(0))  # the letters behind, one place nearer to the root
                before, behind = np.cumsum(here), np.cumsum(moved[::-1])[::-1]
                nodes += [before[-1:], before - here + behind]
                ids.append(np.full(size + 1, key))
                places.append(np.arange(size + 1, dtype=np.int32))
                firsts += [[True, True], codes[1:] != codes[:-1]]
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (ids, places, [n.view(np.int64) for n in nodes], firsts)],
                                                 names=["id", "place", "node", "first"])

    return words.select("id", "word").mapInArrow(run, "id long, place int, node long, first boolean")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, n, other, other_n), both ways round, of words that one inserted, deleted or replaced letter turns into each other.

    ``words`` has distinct values of at least two letters in ``word``, their numbers in ``n``, and keeps its rows in place when read again.
    """
    numbered = words.select(F.monotonically_increasing_id().alias("id"), "word", "n")
    paths = shorter_paths(numbered)
    left_out = paths.where("place > 0")
    replaced = (left_out.select("node", "place", "id").join(left_out.select("node", "place", F.col("id").alias("other_id")), ["node", "place"])
                .where("id < other_id").select("id", "other_id"))
    ends = paths.where("place = 0").select("node", F.col("id").alias("other_id"))
    added = left_out.where("first").select("node", "id").join(ends, "node").select("id", "other_id")
    pairs = replaced.unionByName(added).join(numbered, "id").drop("id")
    pairs = pairs.join(numbered.select(F.col("id").alias("other_id"), F.col("word").alias("other"), F.col("n").alias("other_n")), "other_id")
    # Paths with equal ids may add a wrong pair, but never hide a right one.
    both = F.array(F.struct("word", "n", "other", "other_n"),
                   F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.where(F.levenshtein("word", "other", 1) == 1).select(F.inline(both))


def spelling_variants(docs: DataFrame, text_col: str = "text", shortest: int = SHORTEST, least: int = LEAST, ratio: int = RATIO) -> DataFrame:
    """Words of a corpus and the form each is probably a variant of: word, form, root, n, n_near, form_n.

    ``form`` is the most frequent word one letter apart (ties: first in code-point order), if it
    occurs at least ``ratio`` times as often, and ``root`` the last word reached by going from form
    to form. Words are runs of letters of at least ``shortest``, at least 2, that occur ``least``
    times or more.

    Null texts have no words, repeated rows count each time, extra columns are ignored, and an
    empty table gives no words.
    """
    if shortest < 2:
        raise ValueError("shortest must be at least 2")
    words = reliable_checkpoint(count_words(docs, text_col, shortest, least))
    nearest = (near_words(words).groupBy("word")
               .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus"), F.col("other").alias("form"))).alias("best")))
    form = (-F.col("best.minus") >= ratio * F.col("n"))
    found = words.join(nearest, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                                       F.when(form, F.col("best.form")).alias("form"), F.when(form, -F.col("best.minus")).alias("form_n"))
    found = reliable_checkpoint(found)

    # Each form is more frequent than its variants, so the chains end, and every step doubles their reach.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        moved = reliable_checkpoint(roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("above")), "root", "left"))
        roots = moved.select("word", F.coalesce("above", "root").alias("root"))
        if moved.where("above is not null").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
