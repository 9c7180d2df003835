WITH j AS (
  SELECT c.county_name, d.admission_date AS day
  FROM discharges d JOIN facilities f ON d.facility_id = f.facility_id
  JOIN counties c ON lower(strip_accents(f.county_code)) = lower(strip_accents(c.county_code))
  WHERE d.admission_date IS NOT NULL
), canon AS (SELECT min(county_name) OVER (PARTITION BY lower(strip_accents(county_name))) AS cn, day FROM j),
daily AS (SELECT cn, day, count(*) AS a FROM canon GROUP BY cn, day),
span AS (SELECT cn, min(day) AS f, max(day) AS l FROM daily GROUP BY cn),
cal AS (SELECT cn, unnest(generate_series(f, l, INTERVAL 1 DAY))::DATE AS day FROM span)
SELECT cal.cn AS county_name, cal.day, CAST(coalesce(daily.a, 0) AS BIGINT) AS admissions,
       CAST((SELECT coalesce(sum(d2.a), 0) FROM daily d2 WHERE d2.cn = cal.cn AND d2.day BETWEEN cal.day - 27 AND cal.day)
            AS BIGINT) AS rolling_28
FROM cal LEFT JOIN daily ON daily.cn = cal.cn AND daily.day = cal.day
