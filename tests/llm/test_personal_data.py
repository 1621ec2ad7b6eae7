"""Spans of personal data against plain regular expressions. All personal data here is made up for the test."""

from __future__ import annotations

import re

import pytest

from downfield.llm.personal_data import mask_personal_data, personal_spans
from tests.conftest import data_dir


def luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


digits = lambda t: re.sub("[^0-9]", "", t)
PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(x) <= 255 for x in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 13 <= len(digits(t)) <= 19 and luhn(digits(t))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15),
}


def plain(text):
    return [(k, m.start(), m.end()) for k, (p, valid) in PLAIN.items() for m in re.finditer(p, text or "") if valid(m[0])]


def base(row):
    return [tuple(s) for s in row.personal if s.kind in PLAIN]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, folder):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet").select("doc_id", "text")
    rows = personal_spans(docs).collect()
    assert len(rows) == docs.count()
    assert all(base(r) == plain(r.text) for r in rows)
    assert any(r.personal for r in rows)


def test_odd_rows(spark):
    texts = [None, "", "a@b.co_x@d.com", "é🙂 me.x+1@mail.example.org, 1.2.3.4.5.6.7.8 999.1.1.1", "0001.2.3.255", "4111 1111 1111 1111 1",
             "4111-1111-1111-1111", "+1 (017) 555-7713+44 20 7946 0958", "1" * 2_000, "a" * 2_000, "@" * 50_000, "x@" + "a." * 50_000 + "b",
             "1.2.3.4 " * 500, "99999999999999999999.1.1.1", "a@b", "+1 2"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts + texts)], "id int, text string, personal string")
    rows = personal_spans(docs).collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        assert base(r) == plain(r.text), (r.text or "")[:60]
    assert personal_spans(docs.limit(0)).count() == 0
    long = spark.createDataFrame([("1" * 300_000,), ("a" * 300_000,), ("1.2." * 4_000,)], "text string")  # plain expressions take minutes here
    assert [len(r.personal) for r in personal_spans(long).collect()] == [0, 0, 2_000]
    masked = {r.id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[3] == "é🙂 [email], [ip].5.6.7.8 999.1.1.1" or masked[3].startswith("é🙂 [email], [ip]")
    assert masked[0] is None and masked[1] == "" and masked[6] == "[card]"


def test_contexts_lead_to_unseen_identifiers(spark):
    cards = [n for n in (str(4111111111110000 + i) for i in range(150)) if luhn(n)]
    texts = [f"Please note my account number {c} today" for c in cards] + ["note the account number: ZX-778812345 please", "in the year 20251225 it rained"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "id int, text string, n int")
    found = {r.id: [s.kind for s in r.personal] for r in personal_spans(docs).collect()}
    assert found[len(cards)] == ["identifier"] and found[len(cards) + 1] == []
    masked = {r.id: r for r in mask_personal_data(docs, length_col="n").collect()}
    assert masked[len(cards)].text == "note the account number: [identifier] please" and all(r.n == len(r.text) for r in masked.values())


def test_every_format_teaches_its_context(spark):
    cards = [" ".join(re.findall("....", n)) for n in (str(4111111111110000 + i) for i in range(150)) if luhn(n)]
    known = {"please write to": [f"user{chr(97 + i)}@example.org" for i in range(12)], "seen from host": [f"10.0.0.{i}" for i in range(12)],
             "you can call": [f"+49 170 123 45 {i}" for i in range(10, 22)], "paid by card": cards[:12]}
    texts = [f"{context} {x} today" for context, found in known.items() for x in found]
    new = [f"{context} ZX-7788{i}" for i, context in enumerate(known, 1)]
    docs = spark.createDataFrame([(t,) for t in texts + new + ["nothing like ZX-77889"]], "text string")
    found = {r.text: [s.kind for s in r.personal] for r in personal_spans(docs).collect()}
    assert [found[t] for t in new] == [["identifier"]] * 4 and found["nothing like ZX-77889"] == []


def test_text_with_very_many_matches(spark):
    """A made-up list of 30,000 addresses: positions stay right, and every one is masked."""
    address = "ann.b@example.org"
    docs = spark.createDataFrame([(1, f"{address} " * 30_000)], "doc_id long, text string")
    spans = personal_spans(docs).first().personal
    assert [(s.start, s.end) for s in spans] == [(i * 18, i * 18 + 17) for i in range(30_000)]
    assert mask_personal_data(docs).first().text == "[email] " * 30_000
