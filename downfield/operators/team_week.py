"""Entity-period panels: offense and defense per (season, week, team).

Plain hash aggregations with partial aggregation, so a heavy team-week (or a
heavy league) is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.functions.columns import flag_is_one, safe_ratio
from downfield.operators.plays import attach_expected_pass, expected_pass_table, with_situation_bins

PANEL_KEYS = ("season", "week", "team")

# Offensive measures carried into the form features, in output order.
OFFENSE_FORM_MEASURES = ("epa_per_play", "pass_epa", "rush_epa", "pass_rate", "proe", "rroe")
# Defensive measures carried into the form features, in output order.
DEFENSE_FORM_MEASURES = ("epa_per_play_def", "pass_epa_def", "rush_epa_def", "pass_rate_def")


def _side_aggregates(suffix: str) -> list:
    is_pass = flag_is_one("pass")
    is_rush = flag_is_one("rush")
    return [
        F.count(F.lit(1)).alias(f"plays{suffix}"),
        F.avg("epa").alias(f"epa_per_play{suffix}"),
        F.count_if(is_pass).alias(f"pass_plays{suffix}"),
        F.count_if(is_rush).alias(f"rush_plays{suffix}"),
        F.avg(F.when(is_pass, F.col("epa"))).alias(f"pass_epa{suffix}"),
        F.avg(F.when(is_rush, F.col("epa"))).alias(f"rush_epa{suffix}"),
    ]


def _with_rate(df: DataFrame, suffix: str) -> DataFrame:
    return df.withColumn(f"pass_rate{suffix}",
                         safe_ratio(F.col(f"pass_plays{suffix}"), F.col(f"plays{suffix}")))


def team_week_offense(plays: DataFrame) -> DataFrame:
    """Offensive volume and efficiency per (season, week, team = posteam).

    ``plays`` counts every row (also NULL-EPA rows); EPA means skip NULLs;
    pass/rush count where the flag equals 1. A NULL team is its own group.
    """
    agg = (plays.select("season", "week", F.col("posteam").alias("team"), "epa", "pass", "rush")
           .groupBy(*PANEL_KEYS).agg(*_side_aggregates("")))
    return _with_rate(agg, "")


def team_week_defense(plays: DataFrame) -> DataFrame:
    """The offensive measures by ``defteam`` (allowed), suffixed ``_def``; signs unchanged."""
    agg = (plays.select("season", "week", F.col("defteam").alias("team"), "epa", "pass", "rush")
           .groupBy(*PANEL_KEYS).agg(*_side_aggregates("_def")))
    return _with_rate(agg, "_def")


def team_week_offense_with_expected(plays: DataFrame, baseline: DataFrame | None = None) -> DataFrame:
    """Offense panel plus ``exp_pass_rate``, ``proe`` and ``rroe`` in one aggregation pass.

    ``exp_pass_rate`` is the mean situational ``exp_pass_prob`` of the team-week's
    plays; the baseline is built from all plays before any volume filter.
    """
    needed = plays.select("season", "week", "posteam", "epa", "pass", "rush",
                          "down", "ydstogo", "yardline_100", "xpass")
    if baseline is None:
        baseline = expected_pass_table(needed)
    joined = attach_expected_pass(with_situation_bins(needed), baseline)
    agg = (joined.withColumnRenamed("posteam", "team")
           .groupBy(*PANEL_KEYS)
           .agg(*_side_aggregates(""), F.avg("exp_pass_prob").alias("exp_pass_rate")))
    agg = _with_rate(agg, "")
    return agg.withColumns({
        "proe": F.col("pass_rate") - F.col("exp_pass_rate"),
        "rroe": (F.lit(1.0) - F.col("pass_rate")) - (F.lit(1.0) - F.col("exp_pass_rate")),
    })


def qualified(panel: DataFrame, plays_col: str, min_plays: int = 20) -> DataFrame:
    """Team-weeks with a known team and at least ``min_plays`` plays."""
    return panel.filter(F.col("team").isNotNull() & (F.col(plays_col) >= min_plays))


def qualified_team_weeks(plays: DataFrame, min_plays: int = 20) -> DataFrame:
    """(season, week, team, side, n_plays) for each side with at least ``min_plays`` plays.

    Only play counts are needed, so one aggregation per side over the
    (season, week, team) keys, known teams only.
    """
    sides = []
    for side, team_col in (("off", "posteam"), ("def", "defteam")):
        counts = (plays.filter(F.col(team_col).isNotNull())
                  .groupBy("season", "week", F.col(team_col).alias("team"))
                  .agg(F.count(F.lit(1)).alias("n_plays")))
        sides.append(counts.filter(F.col("n_plays") >= min_plays)
                     .select(*PANEL_KEYS, F.lit(side).alias("side"), "n_plays"))
    return sides[0].unionByName(sides[1])


def situational_efficiency(plays: DataFrame) -> DataFrame:
    """EPA per play and pass rate per team-week and situation (down, distance bin, field bin).

    ``plays`` must carry ``ydstogo_bin`` and ``yardline_bin``. Known offenses only;
    a NULL down is its own situation.
    """
    return (plays.filter(F.col("posteam").isNotNull())
            .groupBy("season", "week", F.col("posteam").alias("team"), "down", "ydstogo_bin", "yardline_bin")
            .agg(F.count(F.lit(1)).alias("plays"), F.avg("epa").alias("epa_per_play"),
                 safe_ratio(F.count_if(flag_is_one("pass")), F.count(F.lit(1))).alias("pass_rate")))


def turnover_adjusted_efficiency(plays: DataFrame, rulings: DataFrame) -> DataFrame:
    """Per (season, week, team, side): turnovers, and EPA per play with and without turnover plays.

    ``plays`` and ``rulings`` are the current rows; a play without a ruling is no turnover.
    ``side`` is 'off' for the offense's plays and 'def' for those it allowed; signs are not flipped.
    """
    intercepted = F.coalesce(F.col("interception") == 1, F.lit(False))
    fumbled = F.coalesce(F.col("fumble_lost") == 1, F.lit(False))
    kept = F.when(~F.col("turnover"), F.col("epa"))
    sides = F.array(F.struct(F.col("posteam").alias("team"), F.lit("off").alias("side")),
                    F.struct(F.col("defteam").alias("team"), F.lit("def").alias("side")))
    rows = (plays.join(rulings, "play_uid", "left")
            .select("season", "week", "epa", "pass", "rush", intercepted.alias("intercepted"), fumbled.alias("fumbled"),
                    (intercepted | fumbled).alias("turnover"), F.inline(sides))
            .filter(F.col("team").isNotNull()))
    return rows.groupBy("season", "week", "team", "side").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if("intercepted").alias("interceptions"),
        F.count_if("fumbled").alias("fumbles_lost"),
        (F.count_if("turnover") / F.count(F.lit(1))).alias("turnover_rate"),
        F.avg("epa").alias("epa_per_play"),
        F.avg(kept).alias("adj_epa_per_play"),
        F.avg(F.when(F.col("pass") == 1, kept)).alias("adj_pass_epa"),
        F.avg(F.when(F.col("rush") == 1, kept)).alias("adj_rush_epa"))
