-- Current schedule: latest revision per game.
SELECT game_id, league_id, season, week, game_type, home_team, away_team, home_score, away_score,
  status, kickoff_at, venue, updated_at
FROM games QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) = 1
