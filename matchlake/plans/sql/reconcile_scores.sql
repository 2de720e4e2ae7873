WITH latest AS (
  SELECT * FROM matches
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC, match_date, kick_off NULLS LAST,
    competition, season, home_team, away_team, home_score NULLS LAST, away_score NULLS LAST) = 1
), feed AS (
  SELECT DISTINCT * EXCLUDE (source, ingested_at) FROM match_events
), goals AS (
  SELECT m.match_id, m.home_score, m.away_score,
         count(*) FILTER ((e.team = m.home_team AND e.shot_outcome = 'Goal')) +
         count(*) FILTER ((e.team = m.away_team AND e.type = 'Own Goal Against')) AS home_event_goals,
         count(*) FILTER ((e.team = m.away_team AND e.shot_outcome = 'Goal')) +
         count(*) FILTER ((e.team = m.home_team AND e.type = 'Own Goal Against')) AS away_event_goals
  FROM latest m JOIN feed e USING (match_id)
  WHERE m.home_score IS NOT NULL AND m.away_score IS NOT NULL
  GROUP BY ALL
)
SELECT *, home_score = home_event_goals AND away_score = away_event_goals AS agrees FROM goals
