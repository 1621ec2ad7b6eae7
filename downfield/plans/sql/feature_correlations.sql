-- |Pearson r| of each candidate game feature with home and away points.
WITH cp AS (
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
f AS (SELECT season, week, team,
  avg(epa_per_play) OVER (PARTITION BY season, team ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cume,
  avg(epa_per_play) OVER (PARTITION BY season, team ORDER BY week ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS roll3
  FROM panel),
cg AS (
  SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) = 1
),
rg AS (
  SELECT season, week, home_team, away_team, home_score, away_score, game_type, game_id FROM cg
  WHERE week BETWEEN 1 AND 18 AND (game_type IS NULL OR game_type IN ('REG', 'Regular'))
),
m AS (SELECT g.game_id, g.season, g.week, g.home_team, g.away_team,
        h.cume AS home_cume, h.roll3 AS home_roll3, a.cume AS away_cume, a.roll3 AS away_roll3
      FROM rg g
      LEFT JOIN f h ON h.season = g.season AND h.week = g.week AND h.team = g.home_team
      LEFT JOIN f a ON a.season = g.season AND a.week = g.week AND a.team = g.away_team)
,
w AS (
  SELECT g.game_id, g.home_score, g.away_score,
    ho.epa_per_play AS home_off_epa_per_play, ho.pass_epa AS home_off_pass_epa,
    ho.rush_epa AS home_off_rush_epa, ho.pass_rate AS home_off_pass_rate,
    ao.epa_per_play AS away_off_epa_per_play, ao.pass_epa AS away_off_pass_epa,
    ao.rush_epa AS away_off_rush_epa, ao.pass_rate AS away_off_pass_rate,
    m.home_cume, m.home_roll3, m.away_cume, m.away_roll3
  FROM rg g JOIN m ON m.game_id = g.game_id
  LEFT JOIN o ho ON ho.season = g.season AND ho.week = g.week AND ho.team = g.home_team
  LEFT JOIN o ao ON ao.season = g.season AND ao.week = g.week AND ao.team = g.away_team
  WHERE g.home_score IS NOT NULL AND g.away_score IS NOT NULL
),
long AS (
  UNPIVOT w ON home_off_epa_per_play, home_off_pass_epa, home_off_rush_epa, home_off_pass_rate,
    away_off_epa_per_play, away_off_pass_epa, away_off_rush_epa, away_off_pass_rate,
    home_cume, home_roll3, away_cume, away_roll3
  INTO NAME feature VALUE v
),
c AS (
  SELECT feature, abs(corr(home_score, v)) AS corr_home, abs(corr(away_score, v)) AS corr_away,
    stddev_samp(v) AS sd
  FROM long GROUP BY feature
),
k AS (SELECT feature, corr_home, corr_away, greatest(corr_home, corr_away) AS max_corr FROM c WHERE sd > 0)
SELECT * FROM k
