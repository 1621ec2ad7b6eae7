-- P(H > A) + 0.5 P(H = A) for independent Poisson means floored at 0.01, by direct summation.
WITH f AS (
  SELECT forecast_id, greatest(pred_home_points, 0.01) AS h, greatest(pred_away_points, 0.01) AS a
  FROM forecasts WHERE pred_home_points IS NOT NULL AND pred_away_points IS NOT NULL
),
k AS (
  SELECT forecast_id, h, a,
    unnest(range(0, CAST(ceil(greatest(h, a) + 12 * sqrt(greatest(h, a)) + 20) AS BIGINT) + 1)) AS k
  FROM f
),
p AS (
  SELECT forecast_id, k, exp(-a + k * ln(a) - lgamma(k + 1)) AS pa, exp(-h + k * ln(h) - lgamma(k + 1)) AS ph FROM k
),
c AS (SELECT forecast_id, pa, ph, sum(ph) OVER (PARTITION BY forecast_id ORDER BY k) AS cdf FROM p)
SELECT forecast_id, sum(pa * ((1 - cdf) + 0.5 * ph)) AS pred_home_wp_skellam FROM c GROUP BY forecast_id
UNION ALL
SELECT forecast_id, NULL FROM forecasts WHERE pred_home_points IS NULL OR pred_away_points IS NULL
