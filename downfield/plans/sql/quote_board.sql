-- Board of basic-method prices (margin 0.05) in three formats plus the raw probability.
WITH d AS (SELECT DISTINCT ON (market_id, outcome) market_id, outcome, prob FROM markets),
s AS (SELECT market_id, count(*)::INTEGER AS n, sum(prob) AS raw_sum,
        max(CASE WHEN prob IS NULL OR prob <= 0 OR prob >= 1 THEN 1 ELSE 0 END) AS bad FROM d GROUP BY market_id),
j AS (SELECT d.*, s.n, s.raw_sum,
        CASE WHEN s.n < 2 THEN 'single_outcome' WHEN s.bad = 1 THEN 'bad_prob'
             WHEN s.raw_sum < 1 - 0.05 THEN 'low_sum' ELSE 'ok' END AS nstatus
      FROM d JOIN s USING (market_id)),
pr AS (SELECT market_id, outcome, prob, n, CASE WHEN nstatus = 'ok' THEN prob / raw_sum END AS p,
         CASE WHEN nstatus = 'ok' THEN 'ok' ELSE 'invalid' END AS status FROM j),
b AS (SELECT market_id, outcome, prob, CASE WHEN status = 'ok' THEN 1 / (p * 1.05) END AS d FROM pr)
SELECT market_id, outcome, d AS decimal,
  CAST(round_even(CASE WHEN d >= 2 THEN 100 * (d - 1) ELSE -100 / (d - 1) END, 0) AS BIGINT) AS american,
  CASE WHEN d IS NOT NULL THEN (SELECT CAST(round((d - 1) * q) AS BIGINT) || '/' || q FROM range(1, 101) t(q) ORDER BY abs((d - 1) - round((d - 1) * q) / q), q LIMIT 1) END AS fractional, prob
FROM b
