"""Credentials in documents: keyword prefilter, anchored expressions near the hits, checksum validation.

One Aho-Corasick pass over the text, lower-cased for A-Z, finds every keyword a credential
can start with. An expression runs only at such a place. Token formats that carry a
checksum must also pass it, so a random string with the right prefix is not reported.
Long runs of hexadecimal digits have no keyword and are searched directly.
"""

from __future__ import annotations

import base64
import json
import re
import zlib

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from downfield.llm.batches import annotate

#: Kinds in reporting order: the first three have fixed rules, the rest are known token formats.
KINDS = ("assign", "access", "hex", "signed_token", "web_token", "private_key")

#: Keywords by kind, in lower case.
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "api_key", "apikey"),
    "access": ("akia",),
    # Hosting and package-registry tokens whose last six characters are a checksum.
    "signed_token": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
    "web_token": ("eyj",),
    "private_key": ("-----begin ",),
}

EXPRESSIONS = {
    "assign": re.compile(rb"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"""
                         rb"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(rb"AKIA[A-Z0-9]+"),
    "signed_token": re.compile(rb"(?:gh[pousr]|npm)_([0-9A-Za-z]{36})(?![0-9A-Za-z])"),
    "web_token": re.compile(rb"(eyJ[\w-]+)\.eyJ[\w-]+\.[\w-]+"),
    "private_key": re.compile(rb"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END (?:[A-Z]+ )*PRIVATE KEY-----"),
}

#: Where an expression fails, it fails at every other keyword of this run too.
RUNS = {"web_token": re.compile(rb"[\w-]+")}

HEX = re.compile(rb"[0-9a-f]{32,}")

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])


def token_checksum(body: str) -> str:
    """CRC-32 of a token's random part in base 62, six digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def _names_algorithm(header: bytes) -> bool:
    try:
        return "alg" in json.loads(base64.urlsafe_b64decode(header + b"=" * (-len(header) % 4)))
    except (ValueError, TypeError):
        return False


def _valid(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[1]) >= 8
    if kind == "access":
        return len(match[0]) >= 16
    if kind == "signed_token":
        body = match[1].decode()
        return token_checksum(body[:30]) == body[30:]
    if kind == "web_token":
        return _names_algorithm(match[1])
    return True


class SecretSearch:
    """Finds credentials in UTF-8 texts."""

    def __init__(self):
        self.keywords = ahocorasick.Automaton()
        for kind, found in KEYWORDS.items():
            for keyword in found:
                self.keywords.add_word(keyword, (kind, len(keyword)))
        self.keywords.make_automaton()

    def find(self, text: bytes | None) -> list[tuple[str, int, int]]:
        """(kind, start, end) in code points, end exclusive, by start and then kind.

        Matches of one kind never overlap: the leftmost wins, and a match that fails its
        length or checksum test is dropped without looking again inside it.
        """
        if not text:
            return []
        spans, free = [], dict.fromkeys(EXPRESSIONS, 0)
        for last, (kind, length) in self.keywords.iter(text.lower().decode("latin-1")):
            start = last - length + 1
            if start < free[kind]:
                continue
            match = EXPRESSIONS[kind].match(text, start)
            if match:
                free[kind] = match.end()
                if _valid(kind, match):
                    spans.append((start, KINDS.index(kind), match.end()))
            elif kind in RUNS:
                free[kind] = RUNS[kind].match(text, start).end()
        spans += [(m.start(), KINDS.index("hex"), m.end()) for m in HEX.finditer(text)]
        spans.sort()
        return self._in_code_points(text, spans)

    @staticmethod
    def _in_code_points(text: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[str, int, int]]:
        out, at, points = [], 0, 0
        for start, kind, end in spans:
            points += len(text[at:start].decode("utf-8", "replace"))
            at = start
            out.append((KINDS[kind], points, points + end - start))  # matches are ASCII
        return out


def find_secrets(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Each document with ``secrets``, an array of (kind, start, end) in code points, end exclusive.

    Null and empty texts have none. An input column named ``secrets`` gives way to the result.
    """

    def start():
        search = SecretSearch()
        return lambda texts: [[[dict(zip(("kind", "start", "end"), s)) for s in search.find(t)] for t in texts]]

    return annotate(docs, text_col, [StructField("secrets", ArrayType(SPAN))], start, keep)


def joined(spans: str, where: str = "true") -> str:
    """SQL for kind:start:end of the spans that meet a condition, comma-joined."""
    return (f"array_join(transform(filter({spans}, s -> {where}), "
            "s -> concat(s.kind, ':', s.start, ':', s.end)), ',')")


def secret_spans(spark, data_dir: str) -> DataFrame:
    """Per document: counts of the three fixed kinds, a digest of their spans, and all spans as text."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"), keep=["doc_id"])
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS[:3]]
    base = joined("secrets", "s.kind in ('assign', 'access', 'hex')")
    return found.select("doc_id", *counts, F.expr(f"sha2({base}, 256)").alias("base_sha256"),
                        F.expr(joined("secrets")).alias("spans"))
