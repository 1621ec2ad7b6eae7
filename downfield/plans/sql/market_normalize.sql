-- Market validation status and normalised probabilities (margin 0.05).
WITH d AS (SELECT DISTINCT ON (market_id, outcome) market_id, outcome, prob FROM markets),
s AS (SELECT market_id, count(*)::INTEGER AS n, sum(prob) AS raw_sum,
        max(CASE WHEN prob IS NULL OR prob <= 0 OR prob >= 1 THEN 1 ELSE 0 END) AS bad FROM d GROUP BY market_id),
j AS (SELECT d.*, s.n, s.raw_sum,
        CASE WHEN s.n < 2 THEN 'single_outcome' WHEN s.bad = 1 THEN 'bad_prob'
             WHEN s.raw_sum < 1 - 0.05 THEN 'low_sum' ELSE 'ok' END AS nstatus
      FROM d JOIN s USING (market_id)),
pr AS (SELECT market_id, outcome, prob, n, CASE WHEN nstatus = 'ok' THEN prob / raw_sum END AS p,
         CASE WHEN nstatus = 'ok' THEN 'ok' ELSE 'invalid' END AS status FROM j)
SELECT market_id, outcome, n AS n_outcomes, raw_sum, CASE WHEN nstatus = 'ok' THEN prob / raw_sum END AS prob_norm,
  nstatus AS status FROM j
