"""Schedule-adjusted team efficiency, point in time.

Each game's offensive EPA per play is credited against the quality of the
defense faced, as that defense was known before the game: its season-to-date
EPA per play allowed minus its own league's season-to-date EPA per play. Only
regular games count, and those still to be played get a row too. A team's
adjusted offense entering week t is the mean of its adjusted games before t
(and symmetrically for defense). Every running quantity is a prefix sum over
a (season, team) series, or over the small (league, season, week) table, so the
job needs no range join and never pairs games with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from downfield.operators.games import attach_sides


def _prior(w_sum: str, w_cnt: str, window) -> F.Column:
    return F.try_divide(F.sum(w_sum).over(window), F.sum(w_cnt).over(window).cast("double"))


def before(*part: str):
    """Rows of the same season and ``part`` with a smaller week."""
    return Window.partitionBy("season", *part).orderBy("week").rangeBetween(Window.unboundedPreceding, -1)


def opponent_adjusted_epa(plays: DataFrame, regular_games: DataFrame) -> DataFrame:
    """(league_id, season, week, team): raw and schedule-adjusted offense and defense entering the week.

    ``regular_games`` has ``league_id`` and one row per game; it gives season, week and league, and
    a row to both teams of every game, played or not.
    """
    slots = regular_games.select("game_id", "league_id", "season", "week", F.inline(F.array(
        F.struct(F.col("home_team").alias("posteam"), F.col("away_team").alias("defteam")),
        F.struct(F.col("away_team").alias("posteam"), F.col("home_team").alias("defteam")))))
    sums = (plays.filter(F.col("posteam").isNotNull() & F.col("defteam").isNotNull())
            .groupBy("game_id", "posteam", "defteam").agg(F.sum("epa").alias("epa_sum"), F.count("epa").alias("epa_n")))
    matchups = (slots.join(sums, ["game_id", "posteam", "defteam"], "left")
                .groupBy("league_id", "season", "week", "posteam", "defteam")
                .agg(F.sum("epa_sum").alias("epa_sum"), F.coalesce(F.sum("epa_n"), F.lit(0)).alias("epa_n")))
    league_weeks = matchups.groupBy("league_id", "season", "week").agg(F.sum("epa_sum").alias("s"), F.sum("epa_n").alias("n"))
    league = league_weeks.select("league_id", "season", "week", _prior("s", "n", before("league_id")).alias("league_prior"))
    # Team-week totals on each side, then each team's strength known before the week.
    off_weeks = matchups.groupBy("league_id", "season", "week", F.col("posteam").alias("team")).agg(
        F.sum("epa_sum").alias("s"), F.sum("epa_n").alias("n"))
    def_weeks = matchups.groupBy("league_id", "season", "week", F.col("defteam").alias("team")).agg(
        F.sum("epa_sum").alias("s"), F.sum("epa_n").alias("n"))
    off_strength = off_weeks.select("league_id", "season", "week", "team",
                                    _prior("s", "n", before("league_id", "team")).alias("off_prior"))
    def_strength = def_weeks.select("league_id", "season", "week", "team",
                                    _prior("s", "n", before("league_id", "team")).alias("def_prior"))
    # Each game, adjusted by the opponent's prior strength relative to the league.
    games = (matchups.withColumn("game_epa", F.try_divide(F.col("epa_sum"), F.col("epa_n").cast("double")))
             .join(league, ["league_id", "season", "week"], "left")
             .join(def_strength.withColumnRenamed("team", "defteam"), ["league_id", "season", "week", "defteam"], "left")
             .join(off_strength.withColumnRenamed("team", "posteam"), ["league_id", "season", "week", "posteam"], "left"))
    off_adj = F.col("game_epa") - F.coalesce(F.col("def_prior") - F.col("league_prior"), F.lit(0.0))
    def_adj = F.col("game_epa") - F.coalesce(F.col("off_prior") - F.col("league_prior"), F.lit(0.0))
    offense = games.select("league_id", "season", "week", F.col("posteam").alias("team"),
                           F.col("game_epa").alias("raw"), off_adj.alias("adj"))
    defense = games.select("league_id", "season", "week", F.col("defteam").alias("team"),
                           F.col("game_epa").alias("raw"), def_adj.alias("adj"))
    off_form = _prior_game_means(offense, "off")
    def_form = _prior_game_means(defense, "def")
    return (off_form.join(def_form, ["league_id", "season", "week", "team"], "full")
            .select("league_id", "season", "week", "team", "off_epa", "adj_off_epa", "def_epa", "adj_def_epa",
                    F.coalesce("off_games", F.lit(0)).cast("long").alias("prior_games")))


def _prior_game_means(games: DataFrame, side: str) -> DataFrame:
    """Per (season, week, team): means over the team's played games of earlier weeks, each game weighted once."""
    weekly = games.groupBy("league_id", "season", "week", "team").agg(
        F.sum("raw").alias("rs"), F.count("raw").alias("rn"), F.sum("adj").alias("as_"),
        F.count("adj").alias("an"))
    w = before("league_id", "team")
    return weekly.select(
        "league_id", "season", "week", "team",
        _prior("rs", "rn", w).alias(f"{side}_epa"), _prior("as_", "an", w).alias(f"adj_{side}_epa"),
        F.coalesce(F.sum("rn").over(w), F.lit(0)).alias(f"{side}_games"))


SITUATIONS = {"late_down": "down in (3, 4)", "short": "ydstogo <= 3", "red_zone": "yardline_100 <= 20"}
ADJUSTED = ("home_off_adj", "home_def_adj", "away_off_adj", "away_def_adj", "home_diff", "away_diff")
PREGAME_COLUMNS = (*ADJUSTED, *[f"{side}_{s}_epa" for side in ("home", "away") for s in SITUATIONS], "home_field")


def _for_later_weeks(df: DataFrame, last_week: int) -> DataFrame:
    """Each row once for every later week up to ``last_week``, in place of its own."""
    return df.where(F.col("week").between(1, last_week - 1)).withColumn("week", F.explode(F.sequence(F.col("week") + 1, F.lit(last_week))))


def pregame_efficiency(plays: DataFrame, regular_games: DataFrame, teams: DataFrame, min_plays: int, last_week: int = 18) -> DataFrame:
    """Opponent-adjusted and situational efficiency of both sides before each regular game.

    A side's offense is compared with what its earlier opponents usually allow, relative to what
    the league's teams allow; its defense likewise. All values are means over earlier weeks of the
    season. ``regular_games`` also has ``league_id``.
    """
    sides = []
    for side, team in (("off", "posteam"), ("def", "defteam")):
        weekly = plays.where(F.col(team).isNotNull()).groupBy("season", "week", F.col(team).alias("team")).agg(F.count("*").alias("plays"), F.avg("epa").alias("epa"))
        sides.append(weekly.where(F.col("plays") >= min_plays).select("season", "week", "team", F.col("epa").alias(side)))
    weekly = sides[0].unionByName(sides[1], allowMissingColumns=True)
    strength = _for_later_weeks(weekly, last_week).groupBy("season", "week", "team").agg(F.avg("off").alias("off"), F.avg("def").alias("def"))

    sums = [f(F.when(F.expr(hit), F.col("epa"))).alias(f"{name}_{f.__name__}") for name, hit in SITUATIONS.items() for f in (F.sum, F.count)]
    situations = plays.where(F.col("posteam").isNotNull()).groupBy("season", "week", F.col("posteam").alias("team")).agg(*sums)
    situations = _for_later_weeks(situations, last_week).groupBy("season", "week", "team").agg(
        *[F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count").cast("double")).alias(f"{name}_epa") for name in SITUATIONS])

    league = (strength.join(teams.select(F.col("team_code").alias("team"), "league_id"), "team")
              .groupBy("league_id", "season", "week").agg(F.avg("off").alias("league_off"), F.avg("def").alias("league_def")))
    played = regular_games.where("home_score is not null and away_score is not null")
    met = played.select("season", "week", F.inline(F.array(F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("other")),
                                                            F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("other")))))
    faced = strength.select("season", "week", F.col("team").alias("other"), "off", "def")
    opponents = (_for_later_weeks(met, last_week).join(faced, ["season", "week", "other"])
                 .groupBy("season", "week", "team").agg(F.avg("off").alias("met_off"), F.avg("def").alias("met_def")))

    known = strength.join(situations, ["season", "week", "team"], "full").join(opponents, ["season", "week", "team"], "full")
    values = ["off", "def", "met_off", "met_def", *[f"{name}_epa" for name in SITUATIONS]]
    games = attach_sides(regular_games, known, values).join(league, ["league_id", "season", "week"], "left")
    adjusted = {f"{side}_{own}_adj": F.col(f"{side}_{own}") - (F.col(f"{side}_met_{other}") - F.col(f"league_{other}"))
                for side in ("home", "away") for own, other in (("off", "def"), ("def", "off"))}
    games = games.withColumns(adjusted).withColumns({"home_diff": F.col("home_off_adj") - F.col("away_def_adj"),
                                                     "away_diff": F.col("away_off_adj") - F.col("home_def_adj"), "home_field": F.lit(1.0)})
    return games.select("game_id", "season", "week", *PREGAME_COLUMNS)
