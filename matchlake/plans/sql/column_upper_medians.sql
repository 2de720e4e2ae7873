-- Upper median (value at position floor(n/2) of the sorted values) of each numeric passenger column.
SELECT 'age' AS column_name, count(*) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) AS n, count(*) FILTER (WHERE NOT (age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) OR age IS NULL) AS nulls,
       (SELECT CAST(v AS DOUBLE) FROM (SELECT age AS v, row_number() OVER (ORDER BY age) - 1 AS i FROM passengers WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)))
        WHERE i = (SELECT count(*) FROM passengers WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) // 2) AS upper_median
FROM passengers
UNION ALL
SELECT 'fare' AS column_name, count(*) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) AS n, count(*) FILTER (WHERE NOT (fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) OR fare IS NULL) AS nulls,
       (SELECT CAST(v AS DOUBLE) FROM (SELECT fare AS v, row_number() OVER (ORDER BY fare) - 1 AS i FROM passengers WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)))
        WHERE i = (SELECT count(*) FROM passengers WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) // 2) AS upper_median
FROM passengers
UNION ALL
SELECT 'parch' AS column_name, count(*) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) AS n, count(*) FILTER (WHERE NOT (parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) OR parch IS NULL) AS nulls,
       (SELECT CAST(v AS DOUBLE) FROM (SELECT parch AS v, row_number() OVER (ORDER BY parch) - 1 AS i FROM passengers WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)))
        WHERE i = (SELECT count(*) FROM passengers WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) // 2) AS upper_median
FROM passengers
UNION ALL
SELECT 'pclass' AS column_name, count(*) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) AS n, count(*) FILTER (WHERE NOT (pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) OR pclass IS NULL) AS nulls,
       (SELECT CAST(v AS DOUBLE) FROM (SELECT pclass AS v, row_number() OVER (ORDER BY pclass) - 1 AS i FROM passengers WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)))
        WHERE i = (SELECT count(*) FROM passengers WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) // 2) AS upper_median
FROM passengers
UNION ALL
SELECT 'sib_sp' AS column_name, count(*) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) AS n, count(*) FILTER (WHERE NOT (sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) OR sib_sp IS NULL) AS nulls,
       (SELECT CAST(v AS DOUBLE) FROM (SELECT sib_sp AS v, row_number() OVER (ORDER BY sib_sp) - 1 AS i FROM passengers WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)))
        WHERE i = (SELECT count(*) FROM passengers WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) // 2) AS upper_median
FROM passengers
UNION ALL
SELECT 'survived' AS column_name, count(*) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) AS n, count(*) FILTER (WHERE NOT (survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) OR survived IS NULL) AS nulls,
       (SELECT CAST(v AS DOUBLE) FROM (SELECT survived AS v, row_number() OVER (ORDER BY survived) - 1 AS i FROM passengers WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)))
        WHERE i = (SELECT count(*) FROM passengers WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) // 2) AS upper_median
FROM passengers
