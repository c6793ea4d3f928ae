-- Monthly world new cases and deaths (next-smaller steps) and their ratio.
WITH p AS (
  SELECT strftime(ObservationDate, '%Y-%m') AS Month, max(Confirmed) AS c, max(Deaths) AS d
  FROM observations GROUP BY 1, CountryOrRegion, ProvinceOrState),
t AS (SELECT Month, CAST(sum(c) AS BIGINT) AS tc, CAST(sum(d) AS BIGINT) AS td FROM p GROUP BY Month),
n AS (
  SELECT Month,
         tc - coalesce(lag(tc) OVER (ORDER BY tc NULLS FIRST, Month NULLS FIRST), 0) AS newCases,
         td - coalesce(lag(td) OVER (ORDER BY td NULLS FIRST, Month NULLS FIRST), 0) AS newDeaths
  FROM t)
SELECT Month, newCases, newDeaths, CAST(newDeaths AS DOUBLE) / NULLIF(newCases, 0) AS ratio FROM n
