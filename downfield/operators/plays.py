"""Per-play preparation: validity flag, situation bins, pass/rush flags, baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.functions.columns import flag_is_one, flag_set, ydstogo_bin, yardline_bin
from downfield.sources.schemas import EXCLUSION_FLAGS

# Play types that are never modelling plays.
NON_SCRIMMAGE_PLAY_TYPES = ("no_play", "kickoff", "extra_point", "two_point_attempt", "punt")

SITUATION_KEYS = ("season", "down", "ydstogo_bin", "yardline_bin")


def valid_play_expr() -> F.Column:
    """True for a regular-season scrimmage play with no exclusion flag set.

    NULL ``season_type`` counts as regular; NULL ``play_type`` is invalid; a NULL
    flag counts as 0. Strings compare exactly.
    """
    regular = F.coalesce(F.col("season_type"), F.lit("REG")) == "REG"
    scrimmage = F.col("play_type").isNotNull() & ~F.col("play_type").isin(*NON_SCRIMMAGE_PLAY_TYPES)
    excluded = F.lit(False)
    for flag in EXCLUSION_FLAGS:
        excluded = excluded | flag_is_one(flag)
    return F.coalesce(regular & scrimmage & ~excluded, F.lit(False))


def with_valid_flag(plays: DataFrame) -> DataFrame:
    return plays.withColumn("is_valid", valid_play_expr())


def with_situation_bins(plays: DataFrame) -> DataFrame:
    """Adds ``ydstogo_bin`` and ``yardline_bin`` (right-closed bins, NULL/NaN -> 'unk')."""
    return plays.withColumns({"ydstogo_bin": ydstogo_bin("ydstogo"),
                              "yardline_bin": yardline_bin("yardline_100")})


def with_kind_flags(plays: DataFrame) -> DataFrame:
    """Adds ``is_pass``/``is_rush``: the flag is non-null and non-zero."""
    return plays.withColumns({"is_pass": flag_set("pass"), "is_rush": flag_set("rush")})


def expected_pass_table(plays: DataFrame) -> DataFrame:
    """Situational baseline: mean upstream ``xpass`` per (season, down, distance bin, field bin).

    Every play counts, valid or not; a NULL ``down`` is a group of its own. The
    result has at most seasons x downs x 36 rows, whatever the play count.
    """
    binned = with_situation_bins(plays.select("season", "down", "ydstogo", "yardline_100", "xpass"))
    return binned.groupBy(*SITUATION_KEYS).agg(F.avg("xpass").alias("exp_pass_prob"))


def attach_expected_pass(plays: DataFrame, baseline: DataFrame) -> DataFrame:
    """Left-join each binned play to its situation's ``exp_pass_prob`` (NULL down matches NULL).

    The baseline has at most seasons x downs x 36 rows whatever the play count,
    so it is broadcast and the plays stay where they are.
    """
    p = plays.alias("p")
    b = baseline.alias("b")
    cond = [F.col(f"p.{k}").eqNullSafe(F.col(f"b.{k}")) for k in SITUATION_KEYS]
    return p.join(F.broadcast(b), cond, "left").select("p.*", F.col("b.exp_pass_prob"))
