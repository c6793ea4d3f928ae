-- Monthly new cases, new deaths and their ratio per country, in calendar order.
WITH peaks AS (
  SELECT CountryOrRegion, strftime(ObservationDate, '%Y-%m') AS Month, max(Confirmed) AS c, max(Deaths) AS d
  FROM observations WHERE ObservationDate IS NOT NULL
  GROUP BY CountryOrRegion, ProvinceOrState, Month),
monthly AS (
  SELECT CountryOrRegion, Month, CAST(sum(c) AS BIGINT) AS CumCases, CAST(sum(d) AS BIGINT) AS CumDeaths
  FROM peaks GROUP BY CountryOrRegion, Month),
new AS (
  SELECT CountryOrRegion, Month, CumCases,
         CASE WHEN lag(Month) OVER w IS NULL THEN CumCases ELSE CumCases - lag(CumCases) OVER w END AS NewCases,
         CumDeaths,
         CASE WHEN lag(Month) OVER w IS NULL THEN CumDeaths ELSE CumDeaths - lag(CumDeaths) OVER w END AS NewDeaths
  FROM monthly WINDOW w AS (PARTITION BY CountryOrRegion ORDER BY Month))
SELECT *, CASE WHEN NewCases > 0 AND NewDeaths IS NOT NULL THEN CAST(NewDeaths AS DOUBLE) / NewCases END AS CFR
FROM new
