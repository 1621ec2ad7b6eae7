-- Turnovers and efficiency without turnover plays, per team-week and side.
WITH cp AS (
  SELECT play_uid, season, week, posteam, defteam, pass, rush, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS epa
  FROM plays
  QUALIFY row_number() OVER (PARTITION BY play_uid ORDER BY ingested_at DESC) = 1
), ruling AS (
  SELECT play_uid, coalesce(interception = 1, false) AS i, coalesce(fumble_lost = 1, false) AS f
  FROM turnovers
  QUALIFY row_number() OVER (PARTITION BY play_uid ORDER BY charted_at DESC) = 1
), p AS (
  SELECT cp.*, coalesce(i, false) AS i, coalesce(f, false) AS f FROM cp LEFT JOIN ruling USING (play_uid)
), sides AS (
  SELECT *, posteam AS team, 'off' AS side FROM p UNION ALL SELECT *, defteam AS team, 'def' AS side FROM p
)
SELECT season, week, team, side, count(*) AS plays, count(*) FILTER (WHERE i) AS interceptions,
       count(*) FILTER (WHERE f) AS fumbles_lost, (count(*) FILTER (WHERE i OR f))::DOUBLE / count(*) AS turnover_rate,
       avg(epa) AS epa_per_play, avg(epa) FILTER (WHERE NOT (i OR f)) AS adj_epa_per_play,
       avg(epa) FILTER (WHERE pass = 1 AND NOT (i OR f)) AS adj_pass_epa,
       avg(epa) FILTER (WHERE rush = 1 AND NOT (i OR f)) AS adj_rush_epa
FROM sides WHERE team IS NOT NULL GROUP BY season, week, team, side
