-- First broken feed rule per current play; clean plays are absent.
WITH cp AS (SELECT * FROM plays QUALIFY row_number() OVER (PARTITION BY play_uid ORDER BY ingested_at DESC) = 1),
tc AS (SELECT DISTINCT team_code FROM teams),
r AS (
  SELECT play_uid, game_id,
    CASE WHEN (posteam IS NULL OR defteam IS NULL) AND play_type IS NOT NULL THEN 'no_team'
         WHEN (posteam IS NOT NULL AND posteam NOT IN (SELECT team_code FROM tc))
           OR (defteam IS NOT NULL AND defteam NOT IN (SELECT team_code FROM tc)) THEN 'unknown_team'
         WHEN posteam = defteam THEN 'same_team'
         WHEN down IS NOT NULL AND down NOT IN (1, 2, 3, 4) THEN 'bad_down'
         WHEN yardline_100 IS NOT NULL AND NOT (yardline_100 BETWEEN 1 AND 99) THEN 'bad_yardline'
         WHEN xpass IS NOT NULL AND NOT (xpass BETWEEN 0 AND 1) THEN 'bad_xpass'
         WHEN isnan(epa) THEN 'nan_epa' END AS reason
  FROM cp)
SELECT * FROM r WHERE reason IS NOT NULL
