-- Backup feed rows under canonical names.
SELECT play_uid, game_id, season_year AS season, game_week AS week, pos_team AS posteam, def_team AS defteam,
  CASE WHEN isnan(down) THEN NULL ELSE down END AS down,
  CASE WHEN isnan(ydstogo) THEN NULL ELSE ydstogo END AS ydstogo,
  CASE WHEN isnan(yardline) THEN NULL ELSE yardline END AS yardline_100,
  play_type, coalesce(pass_attempt = 1, false) AS pass, coalesce(rush_attempt = 1, false) AS rush,
  CASE WHEN isnan(epa) THEN NULL ELSE epa END AS epa,
  CASE WHEN isnan(xpass) THEN NULL ELSE xpass END AS xpass
FROM backup_plays
