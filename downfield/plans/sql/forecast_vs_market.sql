-- Accuracy of each model and of the bookmakers over the same games, per season.
WITH cg AS (
  SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) = 1
),
sel AS (
  SELECT f.model_name, f.game_id, f.pred_home_wp AS model
  FROM forecasts f JOIN cg g ON f.game_id = g.game_id
  WHERE f.issued_at <= g.kickoff_at
  QUALIFY row_number() OVER (PARTITION BY f.model_name, f.game_id ORDER BY f.issued_at DESC, f.forecast_id DESC) = 1
),
quotes AS (SELECT DISTINCT ON (market_id, outcome) * FROM markets),
good AS (
  SELECT market_id, sum(prob) AS total FROM quotes GROUP BY market_id
  HAVING count(*) >= 2 AND bool_and(coalesce(prob > 0 AND prob < 1, false)) AND sum(prob) >= 1 - 0.05
),
market AS (
  SELECT q.game_id, avg(q.prob / m.total) AS market
  FROM quotes q JOIN good m USING (market_id) JOIN cg g ON q.game_id = g.game_id AND q.outcome = g.home_team
  WHERE q.quoted_at <= g.kickoff_at GROUP BY q.game_id
),
o AS (
  SELECT s.model_name, g.season, (g.home_score > g.away_score)::INTEGER AS y, s.model, m.market,
    least(greatest(s.model, 1e-15), 1 - 1e-15) AS p, least(greatest(m.market, 1e-15), 1 - 1e-15) AS q
  FROM sel s JOIN cg g USING (game_id) JOIN market m USING (game_id)
  WHERE g.week BETWEEN 1 AND 18 AND (g.game_type IS NULL OR g.game_type IN ('REG', 'Regular')) AND g.status = 'final'
    AND g.home_score IS NOT NULL AND g.away_score IS NOT NULL AND s.model IS NOT NULL
)
SELECT model_name, season, count(*) AS n_games, avg((model - y) ^ 2) AS model_brier, avg((market - y) ^ 2) AS market_brier,
  avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS model_log_loss, avg(-(y * ln(q) + (1 - y) * ln(1 - q))) AS market_log_loss
FROM o GROUP BY model_name, season
