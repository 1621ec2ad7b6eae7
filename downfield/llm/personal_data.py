"""Personal data in documents: fixed formats, and further identifiers found by bootstrapping.

E-mail and network addresses, payment cards and phone numbers have formats that can be
checked. They seed the search for other identifiers: the two words before a known one are a
pattern; a pattern is trusted by the share of trusted identifiers among all that follow it,
an identifier by the best pattern it follows. After a few rounds over this graph, identifiers
behind highly trusted patterns are personal data too, whatever their format. All steps are
DataFrame operations; a text's findings are kept under its hash, so copies are handled once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.llm.batches import free_name, name
from downfield.session import reliable_checkpoint

#: Expression by kind, in reporting order. Possessive repeats and the conditions in front keep
#: the search linear on long runs of address characters or digits; they don't change what is found.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*FORMATS, "identifier")
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
#: A run of letters, digits and hyphens with at least five digits.
IDENTIFIER = r"(?<![0-9A-Za-z-])(?=(?:[A-Za-z-]*+[0-9]){5})[0-9A-Za-z-]++"
ROUNDS = 3
TRUSTED = 0.8
SEEDS = 5
GROUP = 256  # results appended to one array; appending copies the array
PART = 4096  # characters
CONTEXT = 80  # characters in front of an identifier that are searched for its two words
SHARES = 32  # into which the copies of one text are split where findings rejoin their documents


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda x: F.coalesce(x.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        digits = _digits(found)
        return F.when(F.length(digits).between(13, 19), F.call_function("luhn_check", digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return F.lit(True)


def _in_turn(items: Column, fields: str, step: Callable[[Column, Column], Column]) -> Column:
    """Array of ``step(at, item)`` for each item in order, where ``at`` is the field ``end`` of the result before (0 at first).

    ``fields`` is the type of a result. Results are gathered in groups, so that a text with very many items takes little longer for each.
    """
    def last_end(results: Column, otherwise: Column) -> Column:
        return F.coalesce(F.try_element_at(results, F.lit(-1))["end"], otherwise)

    def add_group(groups: Column, group: Column) -> Column:
        at = last_end(F.try_element_at(groups, F.lit(-1)), F.lit(0))
        none = F.from_json(F.lit("[]"), f"array<struct<{fields}>>")
        return F.concat(groups, F.array(F.aggregate(group, none, lambda done, x: F.concat(done, F.array(step(last_end(done, at), x))))))

    def all_groups(items: Column) -> Column:
        starts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(GROUP))).otherwise(F.array().cast("array<int>"))
        groups = F.transform(starts, lambda first: F.slice(items, first, GROUP))
        return F.flatten(F.aggregate(groups, F.from_json(F.lit("[]"), f"array<array<struct<{fields}>>>"), add_group))

    return _once(items, all_groups)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once even if ``use`` needs it for every item of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, expression: str) -> Column:
    """Leftmost non-overlapping matches as (start, end, found, before): code points, end exclusive, the text in between.

    The positions follow from the lengths of the matches and of the pieces between them.
    """
    all_found = F.regexp_extract_all(text, F.lit(expression), F.lit(0))
    fields = "start:int,end:int,found:string,before:string"

    def place(at: Column, x: Column) -> Column:
        start = at + F.length(x["before"])
        return F.struct(start.alias("start"), (start + F.length(x["found"])).alias("end"), x["found"].alias("found"),
                        F.right(x["before"], F.lit(CONTEXT)).alias("before"))

    pieces = F.zip_with(all_found, F.split(text, expression, -1), lambda f, b: F.struct(f.alias("found"), b.alias("before")))
    pieces = F.filter(pieces, lambda x: x["found"].isNotNull())
    return F.when(F.regexp_like(text, F.lit(expression)), _in_turn(pieces, fields, place)).otherwise(F.from_json(F.lit("[]"), f"array<struct<{fields}>>"))


def _format_spans(text: Column, kind: str) -> Column:
    valid = F.filter(matches(text, FORMATS[kind]), lambda s: _valid(kind, s["found"]))
    return F.transform(valid, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def format_spans(text: Column) -> Column:
    """Valid spans of the fixed formats as (kind, start, end), by kind and then start."""
    none = F.from_json(F.lit("[]"), "array<struct<kind:string,start:int,end:int>>")
    return F.concat(*[F.when(F.contains(text, F.lit(NEEDED[k])), _format_spans(text, k)).otherwise(none) if k in NEEDED
                      else _format_spans(text, k) for k in FORMATS])


def _parts(text: Column) -> Column:
    """The text in pieces of ``PART`` characters. Substrings are counted from the start of a string, so ``_cut`` takes them from these."""
    return F.transform(F.sequence(F.lit(0), F.length(text), F.lit(PART)), lambda at: F.substring(text, at + 1, F.lit(PART)))


def _cut(parts: Column, start: Column, end: Column) -> Column:
    """The text from ``start`` to ``end``, from the few parts that hold it."""
    first = F.floor(start / PART).cast("int")
    near = F.array_join(F.slice(parts, first + 1, F.floor(end / PART).cast("int") - first + 1), "")
    return F.substring(near, start - first * PART + 1, end - start)


def _overlaps(spans: Column, start: Column, end: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < end) & (s["end"] > start))


def _candidates(texts: DataFrame) -> DataFrame:
    """Spans of the fixed formats (seeds) and identifier-like tokens outside them, each with the two words before it."""
    def instance(at: Column, found: Column, before: Column, seed: bool) -> Column:
        return F.struct(at["start"].alias("start"), at["end"].alias("end"), found.alias("found"), before.alias("before"), F.lit(seed).alias("seed"))

    known = _once(_parts(F.col("text")), lambda parts: F.transform("spans", lambda s: instance(
        s, _cut(parts, s["start"], s["end"]), _cut(parts, F.greatest(s["start"] - CONTEXT, F.lit(0)), s["start"]), True)))
    tokens = F.filter(matches(F.col("text"), IDENTIFIER), lambda t: ~_overlaps(F.col("spans"), t["start"], t["end"]))
    tokens = F.transform(tokens, lambda t: instance(t, t["found"], t["before"], False))
    before = r"(\p{L}+)\P{L}{1,3}(\p{L}+)[^\p{L}0-9]{0,3}$"
    return (texts.select("key", F.explode(F.concat(known, tokens)).alias("t"))
            .select("key", "t.start", "t.end", F.lower("t.found").alias("instance"),
                    F.lower(F.concat_ws(" ", F.regexp_extract("t.before", before, 1), F.regexp_extract("t.before", before, 2))).alias("pattern"),
                    "t.seed")
            .where("pattern != ' '").distinct())


def trusted_patterns(graph: DataFrame, rounds: int = ROUNDS, trusted: float = TRUSTED, seeds: int = SEEDS) -> DataFrame:
    """Patterns to believe, from rows (pattern, instance, seed) that say which identifier follows which pattern.

    A pattern's trust is the summed trust of its distinct identifiers over their number plus
    one. It counts once that sum reaches ``seeds`` and the trust ``trusted``; then the
    identifiers behind it inherit its trust, and the next round starts from them.
    """
    graph = reliable_checkpoint(graph.groupBy("pattern", "instance").agg(F.max(F.col("seed").cast("double")).alias("trust")))
    for left in range(rounds - 1, -1, -1):
        good = (graph.groupBy("pattern").agg(F.sum("trust").alias("sum"), (F.sum("trust") / (F.count("*") + 1)).alias("belief"))
                .where((F.col("sum") >= seeds) & (F.col("belief") >= trusted)).select("pattern", "belief"))
        if left:
            heard = graph.join(good, "pattern", "left").groupBy("instance").agg(F.max(F.greatest("trust", F.coalesce("belief", F.lit(0.0)))).alias("trust"))
            graph = reliable_checkpoint(graph.drop("trust").join(heard, "instance"))
    return good


def personal_spans(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Each document with ``personal``: (kind, start, end) in code points, by kind and start.

    Null and empty texts have none. An identifier is reported where no fixed format covers it.
    An input column named ``personal`` gives way to the result.
    """
    columns = [c for c in (docs.columns if keep is None else keep) if c.lower() != "personal"]
    key, spans, share = (free_name(docs, c) for c in ("text_key", "format_spans", "share"))
    text = name(text_col).cast("string")
    hashed = [name(f.name) for f in docs.schema if f.name in columns and "map<" not in f.dataType.simpleString()]
    found = docs.select(*[name(c) for c in columns], F.md5(text).alias(key), F.pmod(F.xxhash64(*hashed), F.lit(SHARES)).alias(share),
                        F.coalesce(format_spans(text), F.array()).alias(spans))
    known = _learned(docs, text_col).withColumn("learned_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return (found.join(known, (name(key) == F.col("learned_key")) & (name(share) == F.col("learned_share")), "left")
            .select(*[name(c) for c in columns], F.concat(name(spans), F.coalesce("learned", F.array())).alias("personal")))


def _learned(docs: DataFrame, text_col: str) -> DataFrame:
    """Spans of further identifiers by text hash, as (learned_key, learned)."""
    text = name(text_col).cast("string")
    texts = docs.select(text.alias("text")).where(F.regexp_like("text", F.lit(r"[0-9@]")))
    candidates = reliable_checkpoint(_candidates(texts.select(F.md5("text").alias("key"), "text", format_spans(F.col("text")).alias("spans"))))
    new = candidates.where("not seed").join(trusted_patterns(candidates.select("pattern", "instance", "seed")), "pattern")
    span = F.struct(F.lit("identifier").alias("kind"), "start", "end")
    return new.groupBy(F.col("key").alias("learned_key")).agg(F.array_sort(F.collect_set(span)).alias("learned"))


def mask_personal_data(docs: DataFrame, text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, as in ``[email]``.

    Overlapping spans are replaced together. ``length_col`` names a column that holds the
    text's length and is brought up to date. Texts without personal data stay as they are.
    """
    spans, pieces_col = free_name(docs, "spans"), free_name(docs, "pieces")
    marked = personal_spans(docs, text_col)
    text = name(text_col)
    ordered = F.array_sort(F.transform("personal", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cut_from(parts: Column) -> Column:
        def cut(at: Column, s: Column) -> Column:
            piece = F.concat(_cut(parts, at, s["start"]), F.lit("["), s["kind"], F.lit("]"))
            return F.struct(F.greatest(at, s["end"]).alias("end"), F.when(s["start"] >= at, piece).otherwise("").alias("piece"))

        return _in_turn(name(spans), "end:int,piece:string", cut)

    pieces = F.when(F.size(name(spans)) > 0, _once(_parts(text), cut_from))
    rest = F.substring(text, F.element_at(name(pieces_col), -1)["end"] + 1, F.length(text))
    masked = F.concat(F.array_join(name(pieces_col)["piece"], ""), rest)
    out = marked.withColumn(spans, ordered).withColumn(pieces_col, pieces).withColumn(text_col, F.when(F.size(name(spans)) > 0, masked).otherwise(text))
    if length_col:
        out = out.withColumn(length_col, F.when(F.size(name(spans)) > 0, F.length(text)).otherwise(name(length_col)).cast(docs.schema[length_col].dataType))
    return out.select(*[name(c) for c in docs.columns])


def personal_data_spans(spark, data_dir: str) -> DataFrame:
    """Per document: counts of the fixed formats, a digest of their spans, and all spans as text."""
    found = personal_spans(spark.read.parquet(f"{data_dir}/documents.parquet"), keep=["doc_id"])
    counts = [F.expr(f"cast(size(filter(personal, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in FORMATS]
    joined = "array_join(transform({}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"
    fixed = joined.format("filter(personal, s -> s.kind != 'identifier')")
    return found.select("doc_id", *counts, F.expr(f"sha2({fixed}, 256)").alias("base_sha256"), F.expr(joined.format("personal")).alias("spans"))
