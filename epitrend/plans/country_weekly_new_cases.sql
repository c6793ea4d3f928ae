-- Weekly new cases and deaths per country from location week peaks, weeks starting on Monday.
WITH peaks AS (
  SELECT CountryOrRegion, CAST(date_trunc('week', ObservationDate) AS DATE) AS WeekStart,
         max(Confirmed) AS c, max(Deaths) AS d
  FROM observations WHERE ObservationDate IS NOT NULL
  GROUP BY CountryOrRegion, ProvinceOrState, WeekStart),
weekly AS (
  SELECT CountryOrRegion, WeekStart, CAST(sum(c) AS BIGINT) AS CumCases, CAST(sum(d) AS BIGINT) AS CumDeaths
  FROM peaks GROUP BY CountryOrRegion, WeekStart)
SELECT CountryOrRegion, WeekStart, CumCases,
       CASE WHEN lag(WeekStart) OVER w IS NULL THEN CumCases ELSE CumCases - lag(CumCases) OVER w END AS NewCases,
       CumDeaths,
       CASE WHEN lag(WeekStart) OVER w IS NULL THEN CumDeaths ELSE CumDeaths - lag(CumDeaths) OVER w END AS NewDeaths
FROM weekly WINDOW w AS (PARTITION BY CountryOrRegion ORDER BY WeekStart)
