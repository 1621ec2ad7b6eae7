-- Current play table: latest ingested row per play_uid, NaN EPA as NULL.
SELECT play_uid, game_id, season, week, posteam, defteam, play_type,
  CASE WHEN isnan(epa) THEN NULL ELSE epa END AS epa, ingested_at
FROM plays QUALIFY row_number() OVER (PARTITION BY play_uid ORDER BY ingested_at DESC) = 1
