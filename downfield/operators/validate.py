"""Feed validation: rule checks that route bad records to a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Play rules in the order they are reported; a play gets the first one it breaks.
PLAY_RULES = ("no_team", "unknown_team", "same_team", "bad_down", "bad_yardline", "bad_xpass", "nan_epa")


def _known(teams: DataFrame, alias: str) -> DataFrame:
    return teams.select(F.col("team_code").alias(f"_{alias}_code")).distinct() \
        .withColumn(f"_{alias}_known", F.lit(True))


def play_violations(plays: DataFrame, teams: DataFrame) -> DataFrame:
    """Current plays with a ``reason`` column: the first broken rule, or NULL if clean.

    ``plays`` must keep raw values (NaN not yet replaced) so NaN EPA is seen.
    Team lookups are equi-joins against the team registry, a dimension table
    that adaptive execution broadcasts once its size is known.
    """
    with_pos = plays.join(_known(teams, "pos"), F.col("posteam") == F.col("_pos_code"), "left")
    with_both = with_pos.join(_known(teams, "def"), F.col("defteam") == F.col("_def_code"), "left")
    pos, de = F.col("posteam"), F.col("defteam")
    unknown = ((pos.isNotNull() & F.col("_pos_known").isNull())
               | (de.isNotNull() & F.col("_def_known").isNull()))
    reason = (F.when((pos.isNull() | de.isNull()) & F.col("play_type").isNotNull(), F.lit("no_team"))
              .when(unknown, F.lit("unknown_team"))
              .when(pos == de, F.lit("same_team"))
              .when(F.col("down").isNotNull() & ~F.col("down").isin(1.0, 2.0, 3.0, 4.0), F.lit("bad_down"))
              .when(F.col("yardline_100").isNotNull() & ~F.col("yardline_100").between(1, 99),
                    F.lit("bad_yardline"))
              .when(F.col("xpass").isNotNull() & ~F.col("xpass").between(0, 1), F.lit("bad_xpass"))
              .when(F.isnan(F.col("epa")), F.lit("nan_epa")))
    return with_both.select(*plays.columns, reason.alias("reason"))


def schedule_violations(games: DataFrame, teams: DataFrame) -> DataFrame:
    """(game_id, reason) for each rule a current game breaks.

    unknown_team: a side not in the registry; same_team: home = away;
    double_booked: a side also plays in another current game of that season-week.
    """
    g = games.select("game_id", "season", "week", "home_team", "away_team")
    known = teams.select(F.col("team_code")).distinct().withColumn("_k", F.lit(True))
    h = g.join(known.withColumnRenamed("team_code", "home_team").withColumnRenamed("_k", "_hk"),
               "home_team", "left")
    both = h.join(known.withColumnRenamed("team_code", "away_team").withColumnRenamed("_k", "_ak"),
                  "away_team", "left")
    unknown = both.filter(F.col("_hk").isNull() | F.col("_ak").isNull()).select(
        "game_id", F.lit("unknown_team").alias("reason"))
    same = g.filter(F.col("home_team") == F.col("away_team")).select(
        "game_id", F.lit("same_team").alias("reason"))
    slots = (g.select("game_id", "season", "week", F.col("home_team").alias("team"))
             .unionByName(g.select("game_id", "season", "week", F.col("away_team").alias("team"))))
    busy = (slots.groupBy("season", "week", "team")
            .agg(F.count_distinct("game_id").alias("_games")).filter(F.col("_games") > 1)
            .drop("_games"))
    double = (slots.join(busy, ["season", "week", "team"]).select("game_id").distinct()
              .select("game_id", F.lit("double_booked").alias("reason")))
    return unknown.unionByName(same).unionByName(double)
