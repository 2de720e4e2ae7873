-- Numeric passenger columns with gaps filled by the column's upper median.
SELECT passenger_id,
       CASE WHEN age IS NULL OR isnan(CAST(age AS DOUBLE)) THEN (SELECT v FROM (SELECT age AS v, row_number() OVER (ORDER BY age) - 1 AS i FROM passengers WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) WHERE i = (SELECT count(*) FROM passengers WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) // 2) ELSE age END AS age,
       CASE WHEN fare IS NULL OR isnan(CAST(fare AS DOUBLE)) THEN (SELECT v FROM (SELECT fare AS v, row_number() OVER (ORDER BY fare) - 1 AS i FROM passengers WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) WHERE i = (SELECT count(*) FROM passengers WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) // 2) ELSE fare END AS fare,
       CASE WHEN parch IS NULL OR isnan(CAST(parch AS DOUBLE)) THEN (SELECT v FROM (SELECT parch AS v, row_number() OVER (ORDER BY parch) - 1 AS i FROM passengers WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) WHERE i = (SELECT count(*) FROM passengers WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) // 2) ELSE parch END AS parch,
       CASE WHEN pclass IS NULL OR isnan(CAST(pclass AS DOUBLE)) THEN (SELECT v FROM (SELECT pclass AS v, row_number() OVER (ORDER BY pclass) - 1 AS i FROM passengers WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) WHERE i = (SELECT count(*) FROM passengers WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) // 2) ELSE pclass END AS pclass,
       CASE WHEN sib_sp IS NULL OR isnan(CAST(sib_sp AS DOUBLE)) THEN (SELECT v FROM (SELECT sib_sp AS v, row_number() OVER (ORDER BY sib_sp) - 1 AS i FROM passengers WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) WHERE i = (SELECT count(*) FROM passengers WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) // 2) ELSE sib_sp END AS sib_sp,
       CASE WHEN survived IS NULL OR isnan(CAST(survived AS DOUBLE)) THEN (SELECT v FROM (SELECT survived AS v, row_number() OVER (ORDER BY survived) - 1 AS i FROM passengers WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) WHERE i = (SELECT count(*) FROM passengers WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) // 2) ELSE survived END AS survived
FROM passengers
