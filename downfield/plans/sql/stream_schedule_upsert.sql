-- Current schedule: latest revision per game_id.
SELECT game_id, status, home_score, away_score, updated_at
FROM games QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) = 1
