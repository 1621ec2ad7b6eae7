-- Opponent-adjusted and situational efficiency of both sides before every regular game.
WITH p AS (
  SELECT * REPLACE (CASE WHEN isnan(epa) THEN NULL ELSE epa END AS epa) FROM plays
  QUALIFY row_number() OVER (PARTITION BY play_uid ORDER BY ingested_at DESC) = 1
),
g AS (
  SELECT * FROM (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) = 1)
  WHERE week BETWEEN 1 AND 18 AND (game_type IS NULL OR game_type IN ('REG', 'Regular'))
),
o AS (SELECT season, week, posteam AS team, avg(epa) AS e FROM p WHERE week >= 1 GROUP BY ALL HAVING count(*) >= 20),
d AS (SELECT season, week, defteam AS team, avg(epa) AS e FROM p WHERE week >= 1 GROUP BY ALL HAVING count(*) >= 20),
slots AS (SELECT DISTINCT season, week FROM g),
known AS (
  SELECT s.season, s.week, t.team_code AS team, t.league_id,
    (SELECT avg(e) FROM o WHERE o.season = s.season AND o.week < s.week AND o.team = t.team_code) AS off,
    (SELECT avg(e) FROM d WHERE d.season = s.season AND d.week < s.week AND d.team = t.team_code) AS def,
    (SELECT avg(epa) FROM p WHERE p.season = s.season AND p.week BETWEEN 1 AND s.week - 1 AND posteam = t.team_code AND down IN (3, 4)) AS late,
    (SELECT avg(epa) FROM p WHERE p.season = s.season AND p.week BETWEEN 1 AND s.week - 1 AND posteam = t.team_code AND ydstogo <= 3) AS short,
    (SELECT avg(epa) FROM p WHERE p.season = s.season AND p.week BETWEEN 1 AND s.week - 1 AND posteam = t.team_code AND yardline_100 <= 20) AS red
  FROM slots s CROSS JOIN teams t
),
league AS (SELECT season, week, league_id, avg(off) AS off, avg(def) AS def FROM known GROUP BY ALL),
met AS (
  SELECT season, week, home_team AS team, away_team AS other FROM g WHERE home_score IS NOT NULL AND away_score IS NOT NULL
  UNION ALL SELECT season, week, away_team, home_team FROM g WHERE home_score IS NOT NULL AND away_score IS NOT NULL
),
faced AS (
  SELECT k.season, k.week, m.team, avg(k.off) AS off, avg(k.def) AS def
  FROM met m JOIN known k ON k.season = m.season AND m.week < k.week AND k.team = m.other GROUP BY ALL
),
sides AS (
  SELECT k.*, f.off AS met_off, f.def AS met_def FROM known k LEFT JOIN faced f USING (season, week, team)
),
r AS (
  SELECT g.game_id, g.season, g.week, h.off - (h.met_def - l.def) AS home_off_adj, h.def - (h.met_off - l.off) AS home_def_adj,
    a.off - (a.met_def - l.def) AS away_off_adj, a.def - (a.met_off - l.off) AS away_def_adj,
    h.late AS home_late_down_epa, h.short AS home_short_epa, h.red AS home_red_zone_epa,
    a.late AS away_late_down_epa, a.short AS away_short_epa, a.red AS away_red_zone_epa
  FROM g LEFT JOIN sides h ON h.season = g.season AND h.week = g.week AND h.team = g.home_team
    LEFT JOIN sides a ON a.season = g.season AND a.week = g.week AND a.team = g.away_team
    LEFT JOIN league l ON l.season = g.season AND l.week = g.week AND l.league_id = g.league_id
)
SELECT *, home_off_adj - away_def_adj AS home_diff, away_off_adj - home_def_adj AS away_diff, 1.0::DOUBLE AS home_field FROM r
