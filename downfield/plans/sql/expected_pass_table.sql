-- Situational baseline: mean xpass per (season, down, distance bin, field bin).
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
b AS (SELECT season, down, CASE WHEN ydstogo IS NULL THEN 'unk' WHEN ydstogo <= 3 THEN 'short' WHEN ydstogo <= 7 THEN 'med'
            WHEN ydstogo <= 10 THEN 'long' WHEN ydstogo <= 15 THEN 'xl' ELSE 'xlplus' END AS ydstogo_bin,
       CASE WHEN yardline_100 IS NULL THEN 'unk' WHEN yardline_100 <= 20 THEN 'red' WHEN yardline_100 <= 40 THEN 'front'
            WHEN yardline_100 <= 60 THEN 'mid' WHEN yardline_100 <= 80 THEN 'back' ELSE 'deep' END AS yardline_bin, xpass FROM cp)
SELECT season, down, ydstogo_bin, yardline_bin, avg(xpass) AS exp_pass_prob
FROM b GROUP BY season, down, ydstogo_bin, yardline_bin
