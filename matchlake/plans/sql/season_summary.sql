-- Per competition season: matches, teams, players, events, goals per scored match, share of level knockouts.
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
    FROM matches) WHERE rn = 1),
pm AS (SELECT competition_id, season_id, count(*) AS matches,
              count(*) FILTER (WHERE home_score IS NOT NULL AND away_score IS NOT NULL) AS scored,
              sum(home_score + away_score) AS goals,
              count(*) FILTER (WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND competition_stage <> 'Group Stage') AS ko,
              count(*) FILTER (WHERE home_score = away_score AND competition_stage <> 'Group Stage') AS lvl
       FROM latest GROUP BY ALL),
tm AS (SELECT competition_id, season_id, count(DISTINCT team) AS teams
       FROM (SELECT competition_id, season_id, home_team AS team FROM latest UNION ALL SELECT competition_id, season_id, away_team FROM latest)
       GROUP BY ALL),
ev AS (SELECT DISTINCT player, player_id, match_id, team, team_id, "timestamp", minute, "type", location, play_pattern, counter_press, foul_committed_card, foul_committed_offensive, foul_committed_penalty, foul_committed_type, foul_won_defensive, foul_won_penalty, pass_type, pass_goal_assist, pass_shot_assist, pass_outcome, pass_cross, position, possession, possession_team, interception_outcome, shot_outcome FROM match_events),
pe AS (SELECT l.competition_id, l.season_id, count(*) AS events, count(DISTINCT ev.player_id) AS players
       FROM ev JOIN latest l ON ev.match_id = l.match_id GROUP BY ALL)
SELECT pm.competition_id, pm.season_id, pm.matches, tm.teams, coalesce(pe.players, 0) AS players,
       coalesce(pe.events, 0) AS events, coalesce(pm.goals, 0) / pm.scored AS goals_per_match,
       pm.lvl / pm.ko AS level_knockout_share
FROM pm LEFT JOIN tm ON pm.competition_id = tm.competition_id AND pm.season_id = tm.season_id
LEFT JOIN pe ON pm.competition_id = pe.competition_id AND pm.season_id = pe.season_id
