-- Fair decimal odds of the home side per forecast, half-to-even to 2 decimals.
SELECT forecast_id,
  CASE WHEN pred_home_wp > 0 AND pred_home_wp < 1 THEN round_even(1 / pred_home_wp, 2) END AS home_decimal_odds
FROM forecasts
