"""Backtests: split, train per season, score held-out games, explain and evaluate.

The model table (one row per finished regular game with its pregame features)
is built once by a single Spark plan and checkpointed, so every fit reads the
checkpoint instead of re-running the feature pipeline. All seasons' models of
one kind (and both sides for points) are grown together by the histogram
booster, so a backtest costs one set of Spark jobs per boosting round.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downfield.operators import boosting, current, form, forecasts as fc, games as game_ops, holdout as ho, opponent, shapley, tuning
from downfield.operators import team_week
from downfield.operators.games import has_result
from downfield.plans import game_jobs, model_store, play_jobs
from downfield.plans.play_jobs import MIN_PLAYS
from downfield.session import output_dir, reliable_checkpoint, spread_checkpoint
from downfield.sources import tables

FEATURES = ["home_cume", "home_roll3", "away_cume", "away_roll3", "home_field"]

# Neutral predictions for week-1 games when no earlier season is used.
COLD_START_HOME_POINTS = 24.5
COLD_START_AWAY_POINTS = 22.0
COLD_START_HOME_WP = 0.53


@dataclass(frozen=True)
class BacktestConfig:
    name: str
    points_loss: str  # 'poisson' or 'squared'
    use_prior_seasons: bool


CONFIGS = {
    "poisson": BacktestConfig("poisson", "poisson", False),
    "baseline_rmse": BacktestConfig("baseline_rmse", "squared", False),
    "poisson_prior_seasons": BacktestConfig("poisson_prior_seasons", "poisson", True),
}


def holdout_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished regular games of the current schedule (the split's population)."""
    return game_jobs.regular_games(spark, data_dir).filter(has_result())


def stratified_holdout(spark: SparkSession, data_dir: str, seed: int = ho.DEFAULT_SEED) -> DataFrame:
    """Seeded 70/30 split of each season's finished regular games, stratified by week."""
    return ho.stratified_holdout(holdout_games(spark, data_dir), seed)


def _fold_seasons(holdout: DataFrame) -> list[int]:
    """Seasons with test games: one small value per season."""
    return sorted(r[0] for r in holdout.filter("is_test").select("season").distinct().collect())


def training_folds(spark: SparkSession, data_dir: str, use_prior_seasons: bool = True) -> DataFrame:
    """Training games per evaluated season."""
    holdout = stratified_holdout(spark, data_dir).cache()
    out = ho.training_folds(holdout, _fold_seasons(holdout), use_prior_seasons)
    return out


def model_table_from(plays: DataFrame, games: DataFrame, seed: int = ho.DEFAULT_SEED,
                     min_plays: int = MIN_PLAYS) -> DataFrame:
    """Model table from current plays and the current schedule; checkpointed.

    Finished regular games with imputed pregame form, ``home_field``, labels
    and the seeded split.
    """
    panel = team_week.qualified(team_week.team_week_offense(plays), "plays", min_plays)
    cume_roll = form.prior_form(panel, ["epa_per_play"], kinds=["cume", "roll3"])
    regular = game_ops.regular_season_games(games)
    matchup = game_ops.pregame_matchup_form(regular, cume_roll)
    imputed = game_ops.impute_season_mean(matchup, game_jobs.MATCHUP_FORM_COLUMNS)
    finished = regular.filter(has_result())
    labels = finished.select("game_id", "home_score", "away_score",
                             (F.col("home_score") > F.col("away_score")).cast("int").alias("home_win"))
    split = ho.stratified_holdout(finished, seed).select("game_id", "is_test")
    table = (imputed.withColumn("home_field", F.lit(1.0)).join(labels, "game_id").join(split, "game_id")
             .select("game_id", "season", "week", *FEATURES, "home_score", "away_score", "home_win", "is_test"))
    return reliable_checkpoint(table)


def model_table(spark: SparkSession, data_dir: str, seed: int = ho.DEFAULT_SEED) -> DataFrame:
    """Model table from the raw feeds (current versions taken first)."""
    plays = play_jobs.current_plays(spark, data_dir, play_jobs.OFFENSE_INPUT)
    games = current.current_games(tables.games(spark, data_dir))
    return model_table_from(plays, games, seed)


def feature_matrix(spark: SparkSession, data_dir: str, features: Sequence[str] = FEATURES) -> DataFrame:
    """Numeric model inputs per finished regular game, keyed by game_id: ``features`` in order, as columns and as one vector.

    Any column of the imputed pregame form and of the pregame game table can be chosen; both only
    know earlier weeks. Identifiers and results are no features.
    """
    known = [*FEATURES, *[c for c in opponent.PREGAME_COLUMNS if c not in FEATURES]]
    unknown = [f for f in features if f not in known]
    if unknown or not features:
        raise ValueError(f"not among the pregame features {known}: {unknown}")
    table = game_jobs.imputed_matchup_form(spark, data_dir).withColumn("home_field", F.lit(1.0)).select("game_id", *FEATURES)
    if not set(features) <= set(FEATURES):
        table = table.join(game_jobs.pregame_game_table(spark, data_dir).drop("season", "week", "home_field"), "game_id")
    scored = holdout_games(spark, data_dir).select("game_id")
    rows = table.join(scored, "game_id").select("game_id", *features)
    return rows.withColumn("feature_vector", F.array(*[F.col(f).cast("double") for f in features]))


POINTS_TARGETS = (("home", "home_score"), ("away", "away_score"))

# Trees on a season's few hundred training games fit noise unless a leaf holds many of them.
# A logistic row weighs at most 0.25, so 10 means at least 40 games.
WIN_MIN_CHILD_HESSIAN = 10.0
# For points, cross-validation on training games (leaves of 1 to 40 games) favours small leaves.
POINTS_LEAF_GAMES = {"poisson": 1, "squared": 5}


def booster_params(kind: str) -> boosting.BoostParams:
    """Shared settings: 50 rounds, learning rate 0.03, 0.8 row and column sampling, L2 1, seed 42."""
    if kind == "poisson":
        return boosting.BoostParams(loss="poisson", max_depth=2, max_delta_step=0.7, min_child_rows=POINTS_LEAF_GAMES[kind])
    if kind == "squared":
        return boosting.BoostParams(loss="squared", max_depth=2, min_child_rows=POINTS_LEAF_GAMES[kind])
    if kind == "win":
        return boosting.BoostParams(loss="logistic", max_depth=4, min_child_weight=WIN_MIN_CHILD_HESSIAN)
    raise ValueError(kind)


@dataclass(frozen=True)
class ModelSpec:
    """One family of per-season models: ``group/season/target`` keys, a loss kind and fold rule."""

    group: str
    target: str
    label: str
    kind: str
    use_prior: bool


def model_key(group: str, season: Column | int, target: str) -> Column:
    s = season if isinstance(season, Column) else F.lit(int(season))
    return F.concat_ws("/", F.lit(group), s.cast("string"), F.lit(target))


def split_key(key: str) -> tuple[str, int, str]:
    group, season, target = key.split("/")
    return group, int(season), target


def win_group(use_prior: bool) -> str:
    """Win models depend only on the fold rule, so configurations sharing it share them."""
    return "win_prior_seasons" if use_prior else "win"


def config_specs(config: BacktestConfig, with_points: bool = True, with_win: bool = True) -> list[ModelSpec]:
    specs = []
    if with_points:
        specs += [ModelSpec(config.name, side, label, config.points_loss, config.use_prior_seasons)
                  for side, label in POINTS_TARGETS]
    if with_win:
        specs.append(ModelSpec(win_group(config.use_prior_seasons), "win", "home_win", "win",
                               config.use_prior_seasons))
    return specs


def fold_rows(table: DataFrame, seasons: list[int], use_prior: bool) -> DataFrame:
    """Model-table rows of every fold, tagged with ``fold_season`` (earlier seasons repeat per fold)."""
    folds = ho.training_folds(table.select("game_id", "season", "is_test"), seasons, use_prior)
    return folds.select("fold_season", "game_id").join(table, "game_id")


def training_rows(table: DataFrame, seasons: list[int], specs: list[ModelSpec]) -> DataFrame:
    """Every spec's per-season training rows, stacked and keyed by model."""
    stacked = None
    folds = {}
    for spec in specs:
        if spec.use_prior not in folds:
            folds[spec.use_prior] = fold_rows(table, seasons, spec.use_prior)
        part = folds[spec.use_prior].select(
            model_key(spec.group, F.col("fold_season"), spec.target).alias("model"),
            F.col("game_id").alias("row_key"), F.col(spec.label).alias("label"), *FEATURES)
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked


def fit_models(table: DataFrame, seasons: list[int], specs: list[ModelSpec], root: str) -> boosting.Booster:
    """All specs' per-season models: saved ones if their training rows are unchanged, the others grown together and saved."""
    unique = list(dict.fromkeys(specs))
    kinds = {(s.group, s.target): s.kind for s in unique}

    def params_for(key: str) -> boosting.BoostParams:
        group, _, target = split_key(key)
        return booster_params(kinds[(group, target)])

    def folder_of(key: str) -> str:
        group, _, target = split_key(key)
        return f"{group}/{target}"

    return model_store.fitted(training_rows(table, seasons, unique), FEATURES, params_for, root, folder_of)


def _x() -> Column:
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURES])


def score_test_games(table: DataFrame, booster: boosting.Booster, config: BacktestConfig,
                     with_points: bool = True, with_win: bool = True) -> DataFrame:
    """Predictions for every test game; week 1 cold-started when no earlier season is used."""
    test = table.filter(F.col("is_test"))
    use_prior = config.use_prior_seasons
    week1 = (F.col("week") == 1) if not use_prior else F.lit(False)
    cols = {}
    if with_points:
        test = booster.predict(test, model_key(config.name, F.col("season"), "home"), _x(), "_home")
        test = booster.predict(test, model_key(config.name, F.col("season"), "away"), _x(), "_away")
        # A season without a model (no training game) has no forecast, not one of 0 points.
        cols["pred_home_points"] = F.when(week1, F.lit(COLD_START_HOME_POINTS)).when(
            F.col("_home").isNotNull(), F.greatest(F.col("_home"), F.lit(0.0)))
        cols["pred_away_points"] = F.when(week1, F.lit(COLD_START_AWAY_POINTS)).when(
            F.col("_away").isNotNull(), F.greatest(F.col("_away"), F.lit(0.0)))
    if with_win:
        test = booster.predict(test, model_key(win_group(use_prior), F.col("season"), "win"), _x(), "_wp")
        cols["pred_home_wp"] = F.when(week1, F.lit(COLD_START_HOME_WP)).otherwise(F.col("_wp"))
    return test.withColumns(cols).drop("_home", "_away", "_wp")


def config_keys(booster: boosting.Booster, specs: list[ModelSpec]) -> list[str]:
    groups = {(s.group, s.target) for s in specs}
    return [k for k in booster.trees if (split_key(k)[0], split_key(k)[2]) in groups]


@dataclass
class BacktestResult:
    predictions: DataFrame
    booster: boosting.Booster
    specs: list[ModelSpec]
    table: DataFrame


def run_backtest(spark: SparkSession, data_dir: str, config: BacktestConfig, with_win: bool = True,
                 with_points: bool = True, out_dir: str | None = None,
                 table: DataFrame | None = None) -> BacktestResult:
    """Splits, fits (or reads back) every season's models, scores the test games."""
    table = table if table is not None else model_table(spark, data_dir)
    seasons = _fold_seasons(table)
    specs = config_specs(config, with_points, with_win)
    booster = fit_models(table, seasons, specs, output_dir(spark, out_dir))
    preds = score_test_games(table, booster, config, with_points, with_win)
    return BacktestResult(preds, booster, specs, table)


def with_derived_columns(preds: DataFrame) -> DataFrame:
    """Outcome labels, margins, Skellam win probability and fair odds of each prediction."""
    return preds.withColumns({
        "actual_margin_home": F.col("home_score") - F.col("away_score"),
        "pred_margin_home": F.col("pred_home_points") - F.col("pred_away_points"),
        "pred_home_wp_skellam": fc.skellam_home_win(F.col("pred_home_points"), F.col("pred_away_points")),
        "home_decimal_odds": fc.decimal_odds(F.col("pred_home_wp")),
    })


def poisson_points_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtested home and away points from Poisson-loss boosted trees."""
    preds = run_backtest(spark, data_dir, CONFIGS["poisson"], with_win=False).predictions
    return preds.select("game_id", "season", "week", "pred_home_points", "pred_away_points")


def squared_points_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtested home and away points from squared-error boosted trees."""
    preds = run_backtest(spark, data_dir, CONFIGS["baseline_rmse"], with_win=False).predictions
    return preds.select("game_id", "season", "week", "pred_home_points", "pred_away_points")


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtested home win probability from a boosted classifier per season."""
    config = BacktestConfig("win", "poisson", False)
    preds = run_backtest(spark, data_dir, config, with_points=False).predictions
    return preds.select("game_id", "season", "week", "pred_home_wp")


def holdout_backtest(spark: SparkSession, data_dir: str, config: str = "poisson") -> DataFrame:
    """Full per-season holdout backtest of one configuration: points, win probability, derived columns."""
    preds = run_backtest(spark, data_dir, CONFIGS[config]).predictions
    return with_derived_columns(preds).orderBy("season", "week", "game_id")


def importance_rows(spark: SparkSession, result: BacktestResult, config: str) -> DataFrame:
    """(config, season, target, feature, importance): normalised gain per fitted model."""
    keys = set(config_keys(result.booster, result.specs))
    rows = []
    for key, values in result.booster.gain_importances().items():
        if key not in keys:
            continue
        _, season, target = split_key(key)
        rows += [(config, season, target, f, float(v)) for f, v in zip(result.booster.features, values)]
    return spark.createDataFrame(rows, "config string, season int, target string, feature string, importance double")


def feature_importances(spark: SparkSession, data_dir: str, config: str = "poisson") -> DataFrame:
    """Per-model feature importances keyed by configuration, season and target."""
    return importance_rows(spark, run_backtest(spark, data_dir, CONFIGS[config]), config)


def summarize_importances(importances: DataFrame) -> DataFrame:
    """Mean importance per feature over seasons and the home and away points models."""
    points = importances.filter(F.col("target").isin("home", "away"))
    return (points.groupBy("config", "feature").agg(F.avg("importance").alias("importance"))
            .orderBy("config", F.col("importance").desc(), "feature"))


def importance_summary(spark: SparkSession, data_dir: str, config: str = "poisson") -> DataFrame:
    """Mean points-model importance per feature, descending."""
    result = run_backtest(spark, data_dir, CONFIGS[config], with_win=False)
    return summarize_importances(importance_rows(spark, result, config))


def shapley_summary(spark: SparkSession, data_dir: str, config: str = "poisson") -> DataFrame:
    """Mean |Shapley contribution| per feature over each model's training rows, per season and target."""
    result = run_backtest(spark, data_dir, CONFIGS[config])
    table, seasons = result.table, _fold_seasons(result.table)
    rows = training_rows(table, seasons, result.specs).select("model", *FEATURES)
    fn = shapley.partition_sums(result.booster.trees, result.booster.params.learning_rate, FEATURES)
    sums = rows.mapInPandas(fn, "model string, feature string, abs_sum double, n long")
    agg = sums.groupBy("model", "feature").agg((F.sum("abs_sum") / F.sum("n")).alias("mean_abs_shap"))
    key = F.split(F.col("model"), "/")
    return agg.select(F.lit(config).alias("config"), key[1].cast("int").alias("season"),
                      key[2].alias("target"), "feature", "mean_abs_shap")


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished regular games with pregame form whose gaps are filled from earlier weeks only."""
    form = game_jobs.matchup_form(spark, data_dir).withColumn("home_field", F.lit(1.0))
    filled = game_ops.impute_earlier_mean(form, game_jobs.MATCHUP_FORM_COLUMNS).select("game_id", "season", "week", *FEATURES)
    games = holdout_games(spark, data_dir).select(
        "game_id", (F.col("home_score") > F.col("away_score")).cast("int").alias("home_win"))
    return filled.join(games, "game_id")


NEUTRAL_HOME_WP = 0.53


def slot_key(season: Column | int, week: Column | int) -> Column:
    """Name of the model that scores a season's week."""
    return F.format_string("%d:%d", *[c if isinstance(c, Column) else F.lit(c) for c in (season, week)])


def earlier_games(table: DataFrame, slots: list[tuple[int, int]], use_prior_seasons: bool = False) -> DataFrame:
    """Every game once for each (season, week) of ``slots`` that it precedes, keyed by ``slot``.

    A game precedes the later weeks of its season and, with ``use_prior_seasons``, all later seasons.
    """
    targets = F.array(*[F.struct(F.lit(s).alias("s"), F.lit(w).alias("w")) for s, w in sorted(slots)])

    def later(slot):
        same = (slot["s"] == F.col("season")) & (slot["w"] > F.col("week"))
        return same | (slot["s"] > F.col("season")) if use_prior_seasons else same

    return table.withColumn("slot", F.explode(F.filter(targets, later))).withColumn("slot", slot_key(F.col("slot.s"), F.col("slot.w")))


def walk_forward(spark: SparkSession, data_dir: str, use_prior_seasons: bool = False, out_dir: str | None = None) -> tuple[DataFrame, boosting.Booster]:
    """Every game with its result and the prediction of a classifier that knows earlier weeks only, and these classifiers."""
    table = reliable_checkpoint(point_in_time_features(spark, data_dir))
    slots = [(r[0], r[1]) for r in table.select("season", "week").distinct().collect()]
    if not slots:
        return table.withColumn("pred_home_wp", F.lit(None).cast("double")), boosting.Booster(booster_params("win"), FEATURES, {}, {})
    train = earlier_games(table, slots, use_prior_seasons).select(
        F.col("slot").alias("model"), F.col("game_id").alias("row_key"), F.col("home_win").alias("label"), *FEATURES)
    folder = "walk_forward_prior_seasons" if use_prior_seasons else "walk_forward"
    booster = model_store.fitted(train, FEATURES, lambda _: booster_params("win"), output_dir(spark, out_dir), lambda _: folder)
    scored = booster.predict(table, slot_key(F.col("season"), F.col("week")), _x(), "_wp")
    return scored.withColumn("pred_home_wp", F.coalesce(F.col("_wp"), F.lit(NEUTRAL_HOME_WP))).drop("_wp"), booster


def walk_forward_backtest(spark: SparkSession, data_dir: str, use_prior_seasons: bool = False) -> DataFrame:
    """Each season-week's games scored by a classifier trained only on earlier weeks.

    One model per (season, week), all grown together by the booster; a game is
    a training row of every later week of its season (and, with
    ``use_prior_seasons``, of every week of later seasons). Weeks without
    earlier games get the neutral 0.53.
    """
    return walk_forward(spark, data_dir, use_prior_seasons)[0].select("game_id", "season", "week", "pred_home_wp")


def walk_forward_evaluation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accuracy of the walk-forward classifiers per season and week.

    Writes the predictions, these metrics, and each season's last model with its importances.
    """
    root = output_dir(spark, out_dir)
    scored, booster = walk_forward(spark, data_dir, out_dir=out_dir)
    path = f"{root}/predictions/walk_forward"
    tables.write_parquet(scored.select("game_id", "season", "week", "home_win", "pred_home_wp"), path)
    scored = spark.read.parquet(path)

    last = scored.groupBy("season").agg(F.max("week").alias("week")).orderBy("season").collect()
    keys = {f"{r.season}:{r.week}": r.season for r in last if f"{r.season}:{r.week}" in booster.trees}
    model_store.save(spark, booster, dict.fromkeys(keys, ""), f"{root}/models/walk_forward_last")
    gains = booster.gain_importances()
    rows = [(season, f, float(v)) for key, season in keys.items() for f, v in zip(FEATURES, gains[key])]
    tables.write_parquet(spark.createDataFrame(rows, "season int, feature string, importance double"), f"{root}/metrics/walk_forward/importances")

    metrics = scored.groupBy("season", "week").agg(
        F.count("*").alias("n_games"), F.avg(F.col("home_win").cast("double")).alias("actual_home_wp"),
        F.avg(fc.squared_miss(F.col("pred_home_wp"), F.col("home_win"))).alias("brier"),
        F.avg(fc.log_loss(F.col("pred_home_wp"), F.col("home_win"))).alias("log_loss"))
    path = f"{root}/metrics/walk_forward/week"
    tables.write_parquet(metrics, path)
    return spark.read.parquet(path)


def backtest_calibration(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backtested home win probability of each configuration against actual home wins, in ten bins; written per configuration."""
    root = output_dir(spark, out_dir)
    table = model_table(spark, data_dir)
    specs = {name: config_specs(config, with_points=False) for name, config in CONFIGS.items()}
    booster = fit_models(table, _fold_seasons(table), [s for group in specs.values() for s in group], root)
    stacked = None
    for name, config in CONFIGS.items():
        preds = score_test_games(table, booster, config, with_points=False).withColumn("model_name", F.lit(name))
        path = f"{root}/metrics/{name}/calibration"
        tables.write_parquet(fc.calibration_bins(preds), path)
        part = spark.read.parquet(path)
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked


TUNED_DEPTHS = (1, 2, 3)
TUNED_ROUNDS = (25, 50, 100)
LEAST_TUNED_GAMES = 10


def tune_points_models(spark: SparkSession, data_dir: str, depths: Sequence[int] = TUNED_DEPTHS, rounds: Sequence[int] = TUNED_ROUNDS,
                       out_dir: str | None = None) -> DataFrame:
    """Cross-validated deviance of each tree depth and number of rounds, per season and side; the best setting's models are saved.

    Only training games are read. All folds and depths grow together with the models on all
    training games, of which the chosen ones are kept up to their number of rounds.
    """
    root = output_dir(spark, out_dir)
    games = model_table(spark, data_dir).where("not is_test")
    enough = games.groupBy("season").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_TUNED_GAMES).select("season")
    sides = F.inline(F.array(*[F.struct(F.lit(side).alias("side"), F.col(label).cast("double").alias("label")) for side, label in POINTS_TARGETS]))
    rows = (tuning.with_folds(games.join(enough, "season"), "season", "game_id", ho.DEFAULT_SEED)
            .select(F.col("game_id").alias("row_key"), "season", "fold", *FEATURES, sides).withColumn("model", F.concat_ws("/", F.col("season").cast("string"), "side")))
    rows = spread_checkpoint(rows.drop("season", "side"))
    candidates = [replace(booster_params("poisson"), max_depth=depth, rounds=max(rounds)) for depth in depths]
    booster = tuning.fit_candidates(rows, FEATURES, candidates)

    means = rows.join(tuning.left_out_means(rows), ["model", "fold"])
    deviance = tuning.poisson_deviance(F.col("label"), F.greatest("mean", F.lit(tuning.LEAST_PREDICTION)))
    baseline = means.groupBy("model").agg(F.avg(deviance).alias("baseline_deviance"))
    predicted = tuning.cross_validated(rows, booster, len(candidates), rounds, _x())
    deviance = tuning.poisson_deviance(F.col("label"), F.greatest("prediction", F.lit(tuning.LEAST_PREDICTION)))
    depth = F.array(*[F.lit(d) for d in depths])[F.col("candidate")].alias("max_depth")
    compared = predicted.groupBy("model", depth, "rounds").agg(F.avg(deviance).alias("cv_deviance")).join(baseline, "model")
    best = F.row_number().over(Window.partitionBy("model").orderBy("cv_deviance", "rounds", "max_depth")) == 1
    season, side = F.split_part("model", F.lit("/"), F.lit(1)).cast("int").alias("season"), F.split_part("model", F.lit("/"), F.lit(2)).alias("side")
    path = f"{root}/metrics/tuning"
    tables.write_parquet(compared.select(season, side, "max_depth", "rounds", "cv_deviance", "baseline_deviance", best.alias("chosen")), path)

    compared = spark.read.parquet(path)
    chosen = {}
    for r in compared.where("chosen").collect():  # one per season and side
        chosen[f"{r.season}/{r.side}|{list(depths).index(r.max_depth)}|{tuning.WHOLE}"] = r.rounds
    booster.trees = {key: booster.trees[key][:n] for key, n in chosen.items()}
    model_store.save(spark, booster, dict.fromkeys(chosen, ""), f"{root}/models/tuned_points")
    return compared


UPCOMING_TARGETS = {"home": ("home_score", "poisson"), "away": ("away_score", "poisson"), "win": ("home_win", "win")}


def score_upcoming_games(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Points, margin and home win probability of every regular game still to be played; written.

    The games of a week are scored by models of their own, fitted on the season's finished games
    of earlier weeks, with form that only knows earlier weeks. Nothing that happens in the same
    week or later changes a forecast. Without an earlier finished game it is the neutral one.
    """
    plays = current.current_plays(tables.read_table(spark, data_dir, "live_plays"), play_jobs.OFFENSE_INPUT)
    games = current.current_games(tables.read_table(spark, data_dir, "live_games")).where(game_ops.is_regular_game())
    panel = team_week.qualified(team_week.team_week_offense(plays), "plays", MIN_PLAYS)
    sides = games.select("season", "week", F.explode(F.array("home_team", "away_team")).alias("team"))
    known = game_ops.attach_sides(games, form.form_before(sides, panel, "epa_per_play"), ["cume", "roll3"]).withColumn("home_field", F.lit(1.0))
    table = reliable_checkpoint(game_ops.impute_earlier_mean(known, game_jobs.MATCHUP_FORM_COLUMNS).select(
        "game_id", "season", "week", "home_team", "away_team", "status", "home_score", "away_score",
        (F.col("home_score") > F.col("away_score")).cast("int").alias("home_win"), *FEATURES))

    upcoming = table.where("status != 'final'")
    slots = [(r[0], r[1]) for r in upcoming.select("season", "week").distinct().collect()]
    scored = upcoming.withColumns({f"_{target}": F.lit(None).cast("double") for target in UPCOMING_TARGETS})
    finished = table.where((F.col("status") == "final") & has_result())
    if slots and not finished.isEmpty():
        labels = F.explode(F.array(*[F.struct(F.lit(t).alias("target"), F.col(label).cast("double").alias("label")) for t, (label, _) in UPCOMING_TARGETS.items()]))
        train = earlier_games(finished, slots).select("slot", F.col("game_id").alias("row_key"), *FEATURES, labels.alias("_t"))
        train = train.select(F.concat_ws("/", "slot", "_t.target").alias("model"), "row_key", "_t.label", *FEATURES)
        booster = model_store.fitted(train, FEATURES, lambda key: booster_params(UPCOMING_TARGETS[key.split("/")[1]][1]),
                                     output_dir(spark, out_dir), lambda key: f"upcoming/{key.split('/')[1]}")
        for target in UPCOMING_TARGETS:
            key = F.concat_ws("/", slot_key(F.col("season"), F.col("week")), F.lit(target))
            scored = booster.predict(scored.drop(f"_{target}"), key, _x(), f"_{target}")
    home, away = F.coalesce("_home", F.lit(COLD_START_HOME_POINTS)), F.coalesce("_away", F.lit(COLD_START_AWAY_POINTS))
    path = f"{output_dir(spark, out_dir)}/predictions/upcoming"
    tables.write_parquet(scored.select(
        "game_id", "season", "week", "home_team", "away_team", home.alias("pred_home_points"), away.alias("pred_away_points"),
        (home - away).alias("pred_margin_home"), F.coalesce("_win", F.lit(COLD_START_HOME_WP)).alias("pred_home_wp")), path)
    return spark.read.parquet(path)


def prediction_outcomes(preds: DataFrame, config: str) -> DataFrame:
    """Backtest predictions in the shape the forecast metrics read."""
    return fc.forecast_outcomes(
        preds.select(F.lit(config).alias("model_name"), "game_id", "pred_home_points", "pred_away_points",
                     "pred_home_wp"),
        preds.select("game_id", "season", "week", "home_score", "away_score", "home_win"))


def model_grid(spark: SparkSession, data_dir: str, out_dir: str | None = None,
               table: DataFrame | None = None) -> DataFrame:
    """Backtests every configuration; writes predictions, metrics, calibration and importances.

    The model table is built once, and every configuration's models (points
    per side and season, win per fold rule and season) grow together in one
    booster run. Returns the stacked predictions of all configurations,
    tagged by ``model``.
    """
    root = output_dir(spark, out_dir)
    table = table if table is not None else model_table(spark, data_dir)
    seasons = _fold_seasons(table)
    specs = {name: config_specs(config) for name, config in CONFIGS.items()}
    booster = fit_models(table, seasons, [s for group in specs.values() for s in group], root)
    stacked = None
    for name, config in CONFIGS.items():
        result = BacktestResult(score_test_games(table, booster, config), booster, specs[name], table)
        preds = with_derived_columns(result.predictions).withColumn("model", F.lit(name))
        path = f"{root}/predictions/{name}"
        tables.write_parquet(preds.orderBy("season", "week", "game_id"), path)
        preds = spark.read.parquet(path)
        outcomes = prediction_outcomes(preds, name)
        season_metrics = fc.accuracy_metrics(outcomes, ["model_name", "season"])
        tables.write_parquet(season_metrics, f"{root}/metrics/{name}/season")
        tables.write_csv(season_metrics.coalesce(1), f"{root}/metrics_csv/{name}/season")
        tables.write_parquet(fc.accuracy_metrics(outcomes, ["model_name", "season", "week"]),
                             f"{root}/metrics/{name}/week")
        tables.write_parquet(fc.calibration_bins(outcomes), f"{root}/metrics/{name}/calibration")
        tables.write_parquet(importance_rows(spark, result, name), f"{root}/metrics/{name}/importances")
        stacked = preds if stacked is None else stacked.unionByName(preds)
    return stacked
