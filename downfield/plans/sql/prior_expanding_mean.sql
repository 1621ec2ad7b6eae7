-- Season-to-date prior mean EPA per play per qualified team-week.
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
panel AS (SELECT * FROM o WHERE team IS NOT NULL AND plays >= 20)
SELECT season, week, team, avg(epa_per_play) OVER (PARTITION BY season, team ORDER BY week
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cume_epa_per_play FROM panel
