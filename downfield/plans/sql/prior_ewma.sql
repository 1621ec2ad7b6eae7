-- Prior exponentially weighted (alpha 0.3) EPA per play, as a recursive fold per series.
WITH RECURSIVE cp AS (
  SELECT play_uid, game_id, league_id, season, week, season_type, posteam, defteam,
         CASE WHEN isnan(down) THEN NULL ELSE down END AS down,
         CASE WHEN isnan(ydstogo) THEN NULL ELSE ydstogo END AS ydstogo,
         CASE WHEN isnan(yardline_100) THEN NULL ELSE yardline_100 END AS yardline_100,
         play_type,
         CASE WHEN isnan(pass) THEN NULL ELSE pass END AS pass,
         CASE WHEN isnan(rush) THEN NULL ELSE rush END AS rush,
         CASE WHEN isnan(epa) THEN NULL ELSE epa END AS epa,
         CASE WHEN isnan(xpass) THEN NULL ELSE xpass END AS xpass,
         special_teams_play, timeout, penalty, qb_spike, qb_kneel
  FROM plays
  QUALIFY row_number() OVER (PARTITION BY play_uid ORDER BY ingested_at DESC) = 1
),
o AS (SELECT season, week, posteam AS team, count(*) AS plays, avg(epa) AS epa_per_play,
         count(*) FILTER (WHERE pass = 1) AS pass_plays, count(*) FILTER (WHERE rush = 1) AS rush_plays,
         avg(epa) FILTER (WHERE pass = 1) AS pass_epa, avg(epa) FILTER (WHERE rush = 1) AS rush_epa,
         (count(*) FILTER (WHERE pass = 1))::DOUBLE / count(*) AS pass_rate
  FROM cp GROUP BY season, week, posteam),
panel AS (SELECT * FROM o WHERE team IS NOT NULL AND plays >= 20),
seq AS (SELECT season, team, week, epa_per_play AS x,
          row_number() OVER (PARTITION BY season, team ORDER BY week) AS rn FROM panel),
rec AS (
  SELECT season, team, rn, week, x AS m, 0 AS gap FROM seq WHERE rn = 1
  UNION ALL
  SELECT s.season, s.team, s.rn, s.week,
    CASE WHEN s.x IS NULL THEN r.m WHEN r.m IS NULL THEN s.x
         ELSE (pow(0.7, r.gap + 1) * r.m + 0.3 * s.x) / (pow(0.7, r.gap + 1) + 0.3) END,
    CASE WHEN s.x IS NULL AND r.m IS NOT NULL THEN r.gap + 1 ELSE 0 END
  FROM rec r JOIN seq s ON s.season = r.season AND s.team = r.team AND s.rn = r.rn + 1
)
SELECT season, week, team, lag(m) OVER (PARTITION BY season, team ORDER BY rn) AS ewm_epa_per_play FROM rec
