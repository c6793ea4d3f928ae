-- Per month, the countries ranked up to 10 by new cases, ties sharing a rank.
WITH peaks AS (
  SELECT CountryOrRegion, strftime(ObservationDate, '%Y-%m') AS Month, max(Confirmed) AS c
  FROM observations WHERE ObservationDate IS NOT NULL
  GROUP BY CountryOrRegion, ProvinceOrState, Month),
monthly AS (
  SELECT CountryOrRegion, Month, CAST(sum(c) AS BIGINT) AS CumCases FROM peaks GROUP BY CountryOrRegion, Month),
new AS (
  SELECT CountryOrRegion, Month,
         CASE WHEN lag(Month) OVER w IS NULL THEN CumCases ELSE CumCases - lag(CumCases) OVER w END AS NewCases
  FROM monthly WINDOW w AS (PARTITION BY CountryOrRegion ORDER BY Month)),
ranked AS (
  SELECT Month, CountryOrRegion, NewCases, CAST(rank() OVER (PARTITION BY Month ORDER BY NewCases DESC) AS INTEGER) AS Rank
  FROM new WHERE NewCases IS NOT NULL)
SELECT * FROM ranked WHERE Rank <= 10
