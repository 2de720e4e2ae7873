WITH latest AS (
  SELECT * FROM detailed_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, match_id, period, "timestamp", minute,
    type, team, team_id NULLS LAST, player NULLS LAST, player_id NULLS LAST, possession, possession_team, play_pattern,
    location NULLS LAST, end_location NULLS LAST, under_pressure NULLS LAST, pass_outcome NULLS LAST,
    shot_outcome NULLS LAST, source) = 1
), teams AS (
  SELECT DISTINCT match_id, team AS side FROM latest
), seen AS (
  SELECT t.side, e.*, coalesce(sum(CASE WHEN e.shot_outcome = 'Goal' THEN CASE WHEN e.team = t.side THEN 1 ELSE -1 END
                                  ELSE 0 END) OVER (PARTITION BY e.match_id, t.side
    ORDER BY e.period, e."timestamp", e.event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lead
  FROM latest e JOIN teams t USING (match_id)
)
SELECT side AS team,
       CASE WHEN lead > 0 THEN 'leading' WHEN lead < 0 THEN 'trailing' ELSE 'level' END AS state,
       count(DISTINCT match_id) AS matches,
       count(*) FILTER (team = side AND type = 'Pass') AS passes,
       count(*) FILTER (team = side AND type = 'Shot') AS shots,
       count(*) FILTER (team = side AND shot_outcome = 'Goal') AS goals,
       count(*) FILTER (team <> side AND type = 'Pass') AS opponent_passes,
       count(*) FILTER (team <> side AND type = 'Shot') AS opponent_shots,
       count(*) FILTER (team <> side AND shot_outcome = 'Goal') AS opponent_goals
FROM seen GROUP BY ALL
