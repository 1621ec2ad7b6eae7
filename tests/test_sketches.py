"""Approximate profiles stay within their stated error bounds of the exact values."""

from __future__ import annotations

from downfield.plans import quality_jobs
from tests.conftest import data_dir, duck_for


def test_quantiles_within_rank_bound(spark):
    folder = data_dir("odd")
    got = {(r["league_id"], r["season"]): r for r in quality_jobs.approx_epa_quantiles(spark, folder).collect()}
    con = duck_for(folder)
    exact = con.execute("""
        WITH cp AS (SELECT league_id, season, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS epa FROM plays
                    QUALIFY row_number() OVER (PARTITION BY play_uid ORDER BY ingested_at DESC) = 1)
        SELECT league_id, season, list_sort(list(epa)) AS v FROM cp WHERE epa IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for league, season, values in exact:
        row = got[(league, season)]
        n = len(values)
        assert row["n_plays"] == n
        for f, col in ((0.1, "epa_p10"), (0.5, "epa_p50"), (0.9, "epa_p90")):
            v = row[col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (col, v)
            assert min(abs(r - f * n) for r in ranks) <= 0.01 * n + 1, (league, season, col)


def test_distinct_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {(r["league_id"], r["season"]): r for r in quality_jobs.approx_distinct_plays(spark, folder).collect()}
    exact = duck_for(folder).execute(
        "SELECT league_id, season, count(*), count(DISTINCT play_uid) FROM plays GROUP BY ALL").fetchall()
    assert len(got) == len(exact)
    for league, season, rows, distinct in exact:
        r = got[(league, season)]
        assert r["rows"] == rows
        assert abs(r["distinct_plays"] - distinct) <= 0.05 * distinct
