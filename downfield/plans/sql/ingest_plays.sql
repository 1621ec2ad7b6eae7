-- Canonical play table: current primary rows, plus backup-only plays with the schedule's league.
WITH cp AS (SELECT * FROM plays QUALIFY row_number() OVER (PARTITION BY play_uid ORDER BY ingested_at DESC) = 1),
cg AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) = 1),
bk AS (SELECT * FROM backup_plays WHERE play_uid NOT IN (SELECT play_uid FROM cp)
       QUALIFY row_number() OVER (PARTITION BY play_uid ORDER BY source_updated_at DESC) = 1),
u AS (
  SELECT play_uid, game_id, league_id, season, week, season_type, posteam, defteam, down, ydstogo, yardline_100,
    play_type, pass, rush, epa, xpass, special_teams_play, timeout, penalty, qb_spike, qb_kneel, 'primary' AS source
  FROM cp
  UNION ALL
  SELECT b.play_uid, b.game_id, g.league_id, b.season_year, b.game_week, b.season_type, b.pos_team, b.def_team,
    b.down, b.ydstogo, b.yardline, b.play_type, b.pass_attempt, b.rush_attempt, b.epa, b.xpass,
    b.special_teams_play, b.timeout, b.penalty, b.qb_spike, b.qb_kneel, 'backup'
  FROM bk b LEFT JOIN cg g ON b.game_id = g.game_id
)
SELECT play_uid, game_id, league_id, season, week, season_type, posteam, defteam,
  CASE WHEN isnan(down) THEN NULL ELSE down END AS down, CASE WHEN isnan(ydstogo) THEN NULL ELSE ydstogo END AS ydstogo, CASE WHEN isnan(yardline_100) THEN NULL ELSE yardline_100 END AS yardline_100,  play_type, CASE WHEN isnan(pass) THEN NULL ELSE pass END AS pass, CASE WHEN isnan(rush) THEN NULL ELSE rush END AS rush, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS epa, CASE WHEN isnan(xpass) THEN NULL ELSE xpass END AS xpass, CASE WHEN isnan(special_teams_play) THEN NULL ELSE special_teams_play END AS special_teams_play, CASE WHEN isnan(timeout) THEN NULL ELSE timeout END AS timeout, CASE WHEN isnan(penalty) THEN NULL ELSE penalty END AS penalty, CASE WHEN isnan(qb_spike) THEN NULL ELSE qb_spike END AS qb_spike, CASE WHEN isnan(qb_kneel) THEN NULL ELSE qb_kneel END AS qb_kneel,  source
FROM u
