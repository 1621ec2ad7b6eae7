-- Schedule-adjusted offense and defense EPA per play entering each week, from earlier weeks only.
WITH cp AS (
  SELECT game_id, posteam, defteam, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS epa FROM plays
  QUALIFY row_number() OVER (PARTITION BY play_uid ORDER BY ingested_at DESC) = 1
),
rg AS (
  SELECT * FROM (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) = 1)
  WHERE week BETWEEN 1 AND 18 AND (game_type IS NULL OR game_type IN ('REG', 'Regular'))
),
slots AS (SELECT game_id, league_id, season, week, home_team AS posteam, away_team AS defteam FROM rg
          UNION ALL SELECT game_id, league_id, season, week, away_team, home_team FROM rg),
m AS (SELECT league_id, season, week, posteam, defteam, sum(epa) AS s, count(epa) AS n
      FROM slots LEFT JOIN cp USING (game_id, posteam, defteam) GROUP BY ALL),
lw AS (SELECT league_id, season, week, sum(s) AS s, sum(n) AS n FROM m GROUP BY ALL),
league AS (SELECT league_id, season, week,
    CASE WHEN sum(n) OVER w > 0 THEN sum(s) OVER w / sum(n) OVER w END AS league_prior
  FROM lw WINDOW w AS (PARTITION BY league_id, season ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
ow AS (SELECT league_id, season, week, posteam AS team, sum(s) AS s, sum(n) AS n FROM m GROUP BY ALL),
dw AS (SELECT league_id, season, week, defteam AS team, sum(s) AS s, sum(n) AS n FROM m GROUP BY ALL),
os AS (SELECT league_id, season, week, team,
    CASE WHEN sum(n) OVER w > 0 THEN sum(s) OVER w / sum(n) OVER w END AS off_prior
  FROM ow WINDOW w AS (PARTITION BY league_id, season, team ORDER BY week RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
ds AS (SELECT league_id, season, week, team,
    CASE WHEN sum(n) OVER w > 0 THEN sum(s) OVER w / sum(n) OVER w END AS def_prior
  FROM dw WINDOW w AS (PARTITION BY league_id, season, team ORDER BY week RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
g AS (SELECT m.league_id, m.season, m.week, m.posteam, m.defteam, CASE WHEN m.n > 0 THEN m.s / m.n END AS game_epa,
        l.league_prior, d.def_prior, o.off_prior
      FROM m LEFT JOIN league l ON l.league_id = m.league_id AND l.season = m.season AND l.week = m.week
      LEFT JOIN ds d ON d.league_id = m.league_id AND d.season = m.season AND d.week = m.week AND d.team = m.defteam
      LEFT JOIN os o ON o.league_id = m.league_id AND o.season = m.season AND o.week = m.week AND o.team = m.posteam),
sides AS (
  SELECT 'off' AS side, league_id, season, week, posteam AS team, game_epa AS raw,
    game_epa - coalesce(def_prior - league_prior, 0) AS adj FROM g
  UNION ALL
  SELECT 'def', league_id, season, week, defteam, game_epa, game_epa - coalesce(off_prior - league_prior, 0) FROM g),
tw AS (SELECT side, league_id, season, week, team, sum(raw) AS rs, count(raw) AS rn, sum(adj) AS a_s, count(adj) AS an FROM sides GROUP BY ALL),
f AS (SELECT side, league_id, season, week, team,
    CASE WHEN sum(rn) OVER w > 0 THEN sum(rs) OVER w / sum(rn) OVER w END AS raw_mean,
    CASE WHEN sum(an) OVER w > 0 THEN sum(a_s) OVER w / sum(an) OVER w END AS adj_mean,
    coalesce(sum(rn) OVER w, 0) AS games
  FROM tw WINDOW w AS (PARTITION BY side, league_id, season, team ORDER BY week RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT coalesce(o.league_id, d.league_id) AS league_id, coalesce(o.season, d.season) AS season, coalesce(o.week, d.week) AS week, coalesce(o.team, d.team) AS team,
  o.raw_mean AS off_epa, o.adj_mean AS adj_off_epa, d.raw_mean AS def_epa, d.adj_mean AS adj_def_epa,
  coalesce(o.games, 0) AS prior_games
FROM (SELECT * FROM f WHERE side = 'off') o
FULL JOIN (SELECT * FROM f WHERE side = 'def') d ON o.league_id = d.league_id AND o.season = d.season AND o.week = d.week AND o.team = d.team
