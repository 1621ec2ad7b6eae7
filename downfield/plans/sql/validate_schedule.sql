-- Rules broken by current games: unknown team, same team, double booking.
WITH cg AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) = 1),
slots AS (SELECT game_id, season, week, home_team AS team FROM cg UNION ALL
          SELECT game_id, season, week, away_team FROM cg)
SELECT game_id, 'unknown_team' AS reason FROM cg
WHERE home_team NOT IN (SELECT team_code FROM teams) OR away_team NOT IN (SELECT team_code FROM teams)
UNION ALL
SELECT game_id, 'same_team' FROM cg WHERE home_team = away_team
UNION ALL
SELECT DISTINCT a.game_id, 'double_booked' FROM slots a JOIN slots b
  ON a.season = b.season AND a.week = b.week AND a.team = b.team AND a.game_id <> b.game_id
