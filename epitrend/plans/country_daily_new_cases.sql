-- Change of each country's daily totals from its previous reported day.
WITH peaks AS (
  SELECT CountryOrRegion, ObservationDate, max(Confirmed) AS c, max(Deaths) AS d
  FROM observations WHERE ObservationDate IS NOT NULL
  GROUP BY CountryOrRegion, ProvinceOrState, ObservationDate),
daily AS (
  SELECT CountryOrRegion, ObservationDate, CAST(sum(c) AS BIGINT) AS Confirmed, CAST(sum(d) AS BIGINT) AS Deaths
  FROM peaks GROUP BY CountryOrRegion, ObservationDate)
SELECT CountryOrRegion, ObservationDate, Confirmed,
       CASE WHEN lag(ObservationDate) OVER w IS NULL THEN Confirmed ELSE Confirmed - lag(Confirmed) OVER w END AS NewCases,
       Deaths,
       CASE WHEN lag(ObservationDate) OVER w IS NULL THEN Deaths ELSE Deaths - lag(Deaths) OVER w END AS NewDeaths
FROM daily
WINDOW w AS (PARTITION BY CountryOrRegion ORDER BY ObservationDate)
