-- Each team's result per match and points over its last five matches.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY match_id
      ORDER BY last_updated DESC NULLS LAST, match_date NULLS LAST, kick_off NULLS LAST,
               competition NULLS LAST, season NULLS LAST, home_team NULLS LAST, away_team NULLS LAST,
               home_score NULLS LAST, away_score NULLS LAST, match_week NULLS LAST,
               competition_stage NULLS LAST, stadium NULLS LAST, referee NULLS LAST,
               home_managers NULLS LAST, away_managers NULLS LAST, competition_id NULLS LAST,
               season_id NULLS LAST, source NULLS LAST) AS rn
    FROM matches) WHERE rn = 1), sides AS (
  SELECT competition_id, season_id, match_id, match_date, kick_off, home_team AS team, home_score AS own, away_score AS other, home_managers AS manager FROM latest
  UNION ALL
  SELECT competition_id, season_id, match_id, match_date, kick_off, away_team, away_score, home_score, away_managers FROM latest),
s AS (SELECT team, match_id, try_cast(match_date AS DATE) AS match_date, kick_off,
             CASE WHEN own > other THEN 'W' WHEN own < other THEN 'L' ELSE 'D' END AS result
      FROM sides WHERE own IS NOT NULL AND other IS NOT NULL
        AND regexp_full_match(match_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(match_date AS DATE) IS NOT NULL),
p AS (SELECT *, CAST(CASE result WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS INTEGER) AS points FROM s)
SELECT team, match_id, match_date, result, points,
       CAST(sum(points) OVER w AS INTEGER) AS form_points, CAST(count(*) OVER w AS INTEGER) AS window_matches
FROM p WINDOW w AS (PARTITION BY team ORDER BY match_date, kick_off NULLS FIRST, match_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
