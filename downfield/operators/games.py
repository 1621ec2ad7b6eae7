"""Schedule operators: regular games, outcome labels, matchup form and imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# game_type values that mean a regular-season game (NULL counts as regular too).
REGULAR_GAME_TYPES = ("REG", "Regular")
REGULAR_WEEKS = (1, 18)

SCHEDULE_COLUMNS = ("season", "week", "home_team", "away_team", "home_score", "away_score",
                    "game_type", "game_id")


def is_regular_game() -> F.Column:
    gt = F.col("game_type")
    return (F.col("week").between(*REGULAR_WEEKS)
            & (gt.isNull() | gt.isin(*REGULAR_GAME_TYPES)))


def regular_season_games(current_games: DataFrame) -> DataFrame:
    """Regular-season games (weeks 1-18) of the current schedule, unplayed ones included."""
    return current_games.filter(is_regular_game()).select(*SCHEDULE_COLUMNS)


def has_result() -> F.Column:
    return F.col("home_score").isNotNull() & F.col("away_score").isNotNull()


def outcome_labels(games: DataFrame) -> DataFrame:
    """``home_win`` (a tie is 0) and ``actual_margin_home`` for games with both scores."""
    return games.filter(has_result()).select(
        "game_id",
        (F.col("home_score") > F.col("away_score")).cast("int").alias("home_win"),
        (F.col("home_score") - F.col("away_score")).alias("actual_margin_home"),
    )


def attach_sides(games: DataFrame, panel: DataFrame, columns: Sequence[str],
                 sides: Sequence[tuple[str, str]] = (("home", "home_team"), ("away", "away_team")),
                 prefix_fmt: str = "{side}_{col}") -> DataFrame:
    """Left-join a (season, week, team) panel once per side of each game.

    Each joined column ``c`` becomes ``prefix_fmt.format(side=..., col=c)``.
    Games without a panel row for a side get NULLs.
    """
    out = games
    for side, team_col in sides:
        right = panel.select(
            F.col("season").alias("_s"), F.col("week").alias("_w"), F.col("team").alias("_t"),
            *[F.col(c).alias(prefix_fmt.format(side=side, col=c)) for c in columns])
        out = (out.join(right, (out["season"] == right["_s"]) & (out["week"] == right["_w"])
                        & (out[team_col] == right["_t"]), "left")
               .drop("_s", "_w", "_t"))
    return out


def pregame_matchup_form(regular_games: DataFrame, form_panel: DataFrame) -> DataFrame:
    """Each regular game with both sides' season-to-date and three-week offensive form."""
    games = regular_games.select("game_id", "season", "week", "home_team", "away_team")
    joined = attach_sides(games, form_panel, ["cume_epa_per_play", "roll3_epa_per_play"])
    return joined.select(
        "game_id", "season", "week", "home_team", "away_team",
        F.col("home_cume_epa_per_play").alias("home_cume"),
        F.col("home_roll3_epa_per_play").alias("home_roll3"),
        F.col("away_cume_epa_per_play").alias("away_cume"),
        F.col("away_roll3_epa_per_play").alias("away_roll3"),
    )


def upcoming_game_form(regular_games: DataFrame, panel: DataFrame, measure: str = "epa_per_play") -> DataFrame:
    """Point-in-time form for every game, played or not, from earlier weeks' panel rows.

    A range condition (panel week < game week) turned into one window: game
    slots and panel rows are stacked per (season, team) and a running sum over
    ``rangeBetween(unboundedPreceding, -1)`` on week reads exactly the rows of
    smaller week. No non-equi join and no per-game fan-out.
    """
    slots = regular_games.select("game_id", "season", "week", "home_team", "away_team")
    side_slots = (slots.select("season", "week", F.col("home_team").alias("team"))
                  .unionByName(slots.select("season", "week", F.col("away_team").alias("team")))
                  .distinct()
                  .withColumns({"_x": F.lit(None).cast("double"), "_row": F.lit(0)}))
    rows = panel.select("season", "week", "team", F.col(measure).alias("_x"), F.lit(1).alias("_row"))
    w = (Window.partitionBy("season", "team").orderBy("week")
         .rangeBetween(Window.unboundedPreceding, -1))
    running = (side_slots.unionByName(rows)
               .select("season", "week", "team", "_row",
                       F.sum("_x").over(w).alias("_sum"),
                       F.count("_x").over(w).alias("_n"),
                       F.coalesce(F.sum("_row").over(w), F.lit(0)).cast("long").alias("_weeks"))
               .filter(F.col("_row") == 0)
               .select("season", "week", "team",
                       F.try_divide(F.col("_sum"), F.col("_n").cast("double")).alias("form"),
                       F.col("_weeks").alias("weeks")))
    joined = attach_sides(slots, running, ["form", "weeks"])
    return joined.select(
        "game_id", "season", "week",
        "home_form", F.coalesce("home_weeks", F.lit(0)).cast("long").alias("home_weeks"),
        "away_form", F.coalesce("away_weeks", F.lit(0)).cast("long").alias("away_weeks"),
    )


def impute_season_mean(games: DataFrame, columns: Sequence[str], group: str = "season") -> DataFrame:
    """Fill NULLs of ``columns`` with the column's mean over the same season's rows.

    The means come from one grouped aggregate (a row per season) joined back,
    rather than a window partitioned by season, so a large season is never a
    single window partition. A season with no value leaves the column NULL.
    """
    means = games.groupBy(group).agg(*[F.avg(c).alias(f"_mean_{c}") for c in columns])
    joined = games.join(F.broadcast(means), group, "left")  # a row per season
    return joined.select(*[F.coalesce(F.col(c), F.col(f"_mean_{c}")).alias(c) if c in columns
                           else F.col(c) for c in games.columns])


def impute_earlier_mean(games: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill NULLs of ``columns`` with the column's mean over the season's games of earlier weeks.

    Later games never change an earlier row. The means come from sums per season and week,
    accumulated over that small table.
    """
    weekly = games.groupBy("season", "week").agg(
        *[F.sum(c).alias(f"_s_{c}") for c in columns], *[F.count(c).alias(f"_n_{c}") for c in columns])
    w = Window.partitionBy("season").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    prior = weekly.select("season", "week", *[
        F.try_divide(F.sum(f"_s_{c}").over(w), F.sum(f"_n_{c}").over(w).cast("double")).alias(f"_m_{c}") for c in columns])
    return games.join(prior, ["season", "week"], "left").select(
        *[F.coalesce(F.col(c), F.col(f"_m_{c}")).alias(c) if c in columns else F.col(c) for c in games.columns])


def matchup_differences(games: DataFrame, offense_form: DataFrame, defense_form: DataFrame,
                        measures: Sequence[str], kinds: Sequence[str] = ("cume", "roll3", "ewm")) -> DataFrame:
    """Per game, each offense's prior form minus the opposing defense's prior form allowed.

    ``<kind>_<m>`` of the offense against ``<kind>_<m>_def`` of the defense,
    as ``home_edge_*`` (home offense vs away defense) and ``away_edge_*``.
    """
    off_cols = [f"{k}_{m}" for k in kinds for m in measures]
    def_cols = [f"{k}_{m}_def" for k in kinds for m in measures]
    g = attach_sides(games, offense_form, off_cols, prefix_fmt="{side}_off_{col}")
    g = attach_sides(g, defense_form, def_cols, prefix_fmt="{side}_def_{col}")
    edges = []
    for side, other in (("home", "away"), ("away", "home")):
        for oc, dc in zip(off_cols, def_cols):
            edges.append((F.col(f"{side}_off_{oc}") - F.col(f"{other}_def_{dc}")).alias(f"{side}_edge_{oc}"))
    return g.select("game_id", "season", "week", "home_team", "away_team", *edges)
