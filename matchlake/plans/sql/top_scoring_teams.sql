-- Top five teams by goals per competition season.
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
  SELECT competition_id, season_id, match_id, home_team AS team, home_score AS own, away_score AS other, home_managers AS manager FROM latest
  UNION ALL
  SELECT competition_id, season_id, match_id, away_team, away_score, home_score, away_managers FROM latest),
per AS (SELECT competition_id, season_id, team, CAST(sum(coalesce(own, 0)) AS BIGINT) AS goals, count(*) AS matches
        FROM sides GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY competition_id, season_id ORDER BY goals DESC, team) AS rank FROM per)
SELECT competition_id, season_id, CAST(rank AS INTEGER) AS rank, team, goals, matches FROM ranked WHERE rank <= 5
