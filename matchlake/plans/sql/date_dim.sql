-- Calendar dimension over the match dates.
WITH d AS (SELECT try_cast(match_date AS DATE) AS d FROM matches
  WHERE regexp_full_match(match_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
b AS (SELECT min(d) AS lo, max(d) AS hi FROM d),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT CAST(date - (SELECT lo FROM b) AS INTEGER) AS id, date, CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week
FROM days
