-- Boolean pass/rush flags per current play.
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
)
SELECT play_uid, coalesce(pass <> 0, false) AS is_pass, coalesce(rush <> 0, false) AS is_rush FROM cp
