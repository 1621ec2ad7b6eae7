-- Naive prices from raw probabilities.
WITH d AS (SELECT DISTINCT ON (market_id, outcome) market_id, outcome,
             CASE WHEN prob > 0 AND prob < 1 THEN prob END AS p FROM markets)
SELECT market_id, outcome, round_even(1 / p, 2) AS decimal_odds,
  CAST(round_even(CASE WHEN p > 0.5 THEN -100 * p / (1 - p) ELSE 100 * (1 - p) / p END, 0) AS BIGINT) AS american,
  CASE WHEN p IS NOT NULL THEN (SELECT CAST(round((1 / p - 1) * q) AS BIGINT) || '/' || q FROM range(1, 101) t(q) ORDER BY abs((1 / p - 1) - round((1 / p - 1) * q) / q), q LIMIT 1) END AS fractional
FROM d
