-- Reliability table in ten right-closed bins of width 0.1.
WITH cg AS (
  SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) = 1
),
sel AS (
  SELECT f.model_name, f.game_id, f.forecast_id, f.issued_at, f.pred_home_points, f.pred_away_points, f.pred_home_wp
  FROM forecasts f JOIN cg g ON f.game_id = g.game_id
  WHERE f.issued_at <= g.kickoff_at
  QUALIFY row_number() OVER (PARTITION BY f.model_name, f.game_id ORDER BY f.issued_at DESC, f.forecast_id DESC) = 1
),
sg AS (
  SELECT game_id, season, week, home_score, away_score, (home_score > away_score)::INTEGER AS home_win FROM cg
  WHERE week BETWEEN 1 AND 18 AND (game_type IS NULL OR game_type IN ('REG', 'Regular'))
    AND status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL
),
o AS (
  SELECT s.model_name, s.pred_home_wp, g.season, g.week, g.home_win,
    (s.pred_home_points - s.pred_away_points) - (g.home_score - g.away_score) AS em,
    s.pred_home_points - g.home_score AS eh, s.pred_away_points - g.away_score AS ea,
    (s.pred_home_wp - g.home_win) ^ 2 AS br,
    CASE WHEN s.pred_home_wp IS NOT NULL THEN
      -(g.home_win * ln(least(greatest(s.pred_home_wp, 1e-15), 1 - 1e-15))
        + (1 - g.home_win) * ln(1 - least(greatest(s.pred_home_wp, 1e-15), 1 - 1e-15))) END AS ll
  FROM sel s JOIN sg g ON s.game_id = g.game_id
),
b AS (
  SELECT model_name, pred_home_wp, home_win,
    (pred_home_wp > 0.1)::INT + (pred_home_wp > 0.2)::INT + (pred_home_wp > 0.3)::INT
    + (pred_home_wp > 0.4)::INT + (pred_home_wp > 0.5)::INT + (pred_home_wp > 0.6)::INT
    + (pred_home_wp > 0.7)::INT + (pred_home_wp > 0.8)::INT + (pred_home_wp > 0.9)::INT AS bin
  FROM o WHERE pred_home_wp IS NOT NULL AND pred_home_wp BETWEEN 0 AND 1
)
SELECT model_name, (2 * bin + 1) / 20.0 AS pred_bin, count(*) AS n_games,
  avg(pred_home_wp) AS pred_home_wp_mean, avg(home_win) AS actual_home_wp
FROM b GROUP BY model_name, bin
