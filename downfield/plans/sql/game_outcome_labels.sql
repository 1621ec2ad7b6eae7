-- Home win and margin of finished current games.
WITH cg AS (
  SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) = 1
),
rg AS (
  SELECT season, week, home_team, away_team, home_score, away_score, game_type, game_id FROM cg
  WHERE week BETWEEN 1 AND 18 AND (game_type IS NULL OR game_type IN ('REG', 'Regular'))
)
SELECT game_id, (home_score > away_score)::INTEGER AS home_win, home_score - away_score AS actual_margin_home
FROM cg WHERE home_score IS NOT NULL AND away_score IS NOT NULL
