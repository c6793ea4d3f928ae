-- Daily world totals, active cases, case fatality ratio and reporting locations.
WITH peaks AS (
  SELECT ObservationDate AS d, CountryOrRegion, ProvinceOrState,
         max(Confirmed) AS c, max(Deaths) AS x, max(Recovered) AS r
  FROM observations WHERE ObservationDate IS NOT NULL GROUP BY 1, 2, 3),
daily AS (
  SELECT d, CAST(sum(c) AS BIGINT) AS tc, CAST(sum(x) AS BIGINT) AS td, CAST(sum(r) AS BIGINT) AS tr,
         count(*) AS n
  FROM peaks GROUP BY d)
SELECT d AS ObservationDate, tc AS TotalConfirmed, td AS TotalDeaths, tr AS TotalRecovered,
       CAST(coalesce(tc, 0) - coalesce(td, 0) - coalesce(tr, 0) AS BIGINT) AS Active,
       CAST(td AS DOUBLE) / NULLIF(tc, 0) AS CFR,
       n AS Locations
FROM daily ORDER BY d
