"""Market pricing: worked examples, the sum law, and solver-path agreement."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from downfield.operators import markets as mk
from downfield.plans import market_jobs
from tests.conftest import data_dir

SCHEMA = "market_id string, game_id string, league_id string, market_type string, book string, " \
         "outcome string, prob double, quoted_at timestamp_ntz"


def market_rows(spark, rows):
    """Made-up markets for the test: (market_id, outcome, prob) triples."""
    full = [(m, None, "L", "t", "b", o, p, None) for m, o, p in rows]
    return spark.createDataFrame(full, SCHEMA)


@pytest.fixture()
def examples(spark):
    return market_rows(spark, [
        ("two", "a", 0.6), ("two", "b", 0.4),
        ("three", "a", 0.5), ("three", "b", 0.3), ("three", "c", 0.2),
        ("single", "a", 0.7),
        ("bad", "a", 0.0), ("bad", "b", 0.9),
        ("dup", "a", 0.55), ("dup", "a", 0.55), ("dup", "b", 0.5),
    ])


def odds_of(df, market):
    return [round(r["odds"], 6) for r in df.filter(F.col("market_id") == market).orderBy("outcome").collect()]


def test_closed_form_examples(examples):
    assert odds_of(mk.price_closed_form(examples, "basic"), "two") == [1.587302, 2.380952]
    assert odds_of(mk.price_closed_form(examples, "wpo"), "two") == [1.6, 2.352941]
    assert odds_of(mk.price_closed_form(examples, "additive"), "two") == [1.6, 2.352941]


@pytest.mark.parametrize("method,param,value,odds", [
    ("odds_ratio", "c", 1.083012, [1.923351, 3.154485, 4.693403]),
    ("power", "k", 0.952759, [1.935571, 3.149036, 4.633938]),
    ("shin", "z", 0.025099, [1.927758, 3.161735, 4.651584]),
])
def test_solved_examples(examples, method, param, value, odds):
    priced = mk.price_solved(examples, method)
    assert odds_of(priced, "three") == odds
    params = {round(r[param], 6) for r in priced.filter(F.col("market_id") == "three").collect()}
    assert params == {value}
    status = {r["market_id"]: r["status"] for r in priced.collect()}
    assert status["single"] == "invalid" and status["bad"] == "invalid"
    assert status["dup"] == "ok"


def test_invalid_markets_keep_rows(examples):
    priced = mk.price_closed_form(examples, "balanced_book")
    rows = priced.filter(F.col("market_id") == "single").collect()
    assert len(rows) == 1 and rows[0]["odds"] is None and rows[0]["status"] == "invalid"
    assert priced.filter(F.col("market_id") == "dup").count() == 2


def test_normalize_statuses(spark):
    df = market_rows(spark, [("s", "a", 0.5), ("n", "a", None), ("n", "b", 0.5),
                             ("low", "a", 0.3), ("low", "b", 0.3), ("ok", "a", 0.5), ("ok", "b", 0.52)])
    got = {r["market_id"]: r["status"] for r in mk.normalize(df).collect()}
    assert got == {"s": "single_outcome", "n": "bad_prob", "low": "low_sum", "ok": "ok"}


@pytest.mark.parametrize("job", ["price_basic", "price_wpo", "price_additive", "price_balanced_book",
                                 "price_odds_ratio", "price_power", "price_shin"])
def test_sum_of_inverse_odds_is_one_plus_margin(spark, job):
    priced = getattr(market_jobs, job)(spark, data_dir("sf0.01"))
    sums = (priced.filter(F.col("status") == "ok").groupBy("market_id")
            .agg(F.sum(1 / F.col("odds")).alias("s")).collect())
    assert sums
    for r in sums:
        assert abs(r["s"] - 1.05) < 1e-9, (job, r)


def test_zero_margin_fixes_parameters(examples):
    priced = mk.price_solved(examples, "power", margin=0.0)
    row = priced.filter((F.col("market_id") == "two") & (F.col("outcome") == "a")).first()
    assert row["k"] == 1.0 and abs(row["odds"] - 1 / 0.6) < 1e-12


def test_bad_arguments_raise(examples):
    with pytest.raises(ValueError):
        mk.price_closed_form(examples, "basic", margin=-0.1)
    with pytest.raises(ValueError):
        mk.price_solved(examples, "shin", gross_margin=1.0)


def test_market_with_very_many_outcomes(spark):
    n = 200_000
    rows = spark.range(n).select(F.lit("title").alias("market_id"), F.col("id").cast("string").alias("outcome"),
                                 ((F.col("id") % 7 + 1) / (4.0 * n)).alias("prob"))
    total = mk.price_solved(rows, "odds_ratio").agg(F.sum(1 / F.col("odds"))).first()[0]
    assert abs(total - 1.05) < 1e-9


def test_board_of_even_money_back(spark):
    board = mk.quote_board(mk.price_closed_form(market_rows(spark, [("m", "a", 0.92), ("m", "b", 0.046)]), "basic"))
    odds = {r["outcome"]: r for r in board.collect()}
    assert len(odds) == 2 and abs(odds["a"]["decimal"] - 1) < 1e-12


def test_unnormalised_prices(spark):
    example = {r["outcome"]: r for r in mk.price_all_methods(market_rows(spark, [("m", "a", 0.6), ("m", "b", 0.42)]), normalized=False).collect()}
    assert [round(example[o]["basic"], 6) for o in "ab"] == [1.587302, 2.267574]
    assert [round(example[o]["additive"], 6) for o in "ab"] == [1.6, 2.247191]
    priced = market_jobs.price_without_normalizing(spark, data_dir("sf0.01"))
    assert priced.where("abs(wpo - additive) > 1e-9").count() == 0
    methods = ("odds_ratio", "power", "shin")
    sums = priced.where("status = 'ok'").groupBy("market_id").agg(*[F.sum(1 / F.col(m)).alias(m) for m in methods]).collect()
    assert sums and all(r[m] is None or abs(r[m] - 1.05) < 1e-9 for r in sums for m in methods)
