-- Each player's goals and shots per match and over their last five dated matches.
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
ev AS (SELECT DISTINCT player, player_id, match_id, team, team_id, "timestamp", minute, "type", location, play_pattern, counter_press, foul_committed_card, foul_committed_offensive, foul_committed_penalty, foul_committed_type, foul_won_defensive, foul_won_penalty, pass_type, pass_goal_assist, pass_shot_assist, pass_outcome, pass_cross, position, possession, possession_team, interception_outcome, shot_outcome FROM match_events),
pm AS (SELECT match_id, CAST(player_id AS BIGINT) AS player_id, count(*) FILTER (WHERE shot_outcome = 'Goal') AS goals,
              count(*) FILTER (WHERE "type" = 'Shot') AS shots
       FROM ev WHERE player_id IS NOT NULL GROUP BY 1, 2),
d AS (SELECT match_id, try_cast(match_date AS DATE) AS match_date, kick_off FROM latest
      WHERE regexp_full_match(match_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(match_date AS DATE) IS NOT NULL)
SELECT pm.player_id, pm.match_id, d.match_date, pm.goals, pm.shots,
       CAST(sum(pm.goals) OVER w AS BIGINT) AS form_goals, CAST(sum(pm.shots) OVER w AS BIGINT) AS form_shots,
       CAST(count(*) OVER w AS INTEGER) AS window_matches
FROM pm JOIN d ON pm.match_id = d.match_id
WINDOW w AS (PARTITION BY pm.player_id ORDER BY d.match_date, d.kick_off NULLS FIRST, pm.match_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
