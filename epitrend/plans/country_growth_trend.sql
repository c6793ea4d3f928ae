-- Least-squares slope of ln(1 + max(new cases, 0)) over the last 28 days, per country with 7 or more days.
WITH peaks AS (
  SELECT CountryOrRegion, ObservationDate, max(Confirmed) AS c
  FROM observations WHERE ObservationDate IS NOT NULL
  GROUP BY CountryOrRegion, ProvinceOrState, ObservationDate),
daily AS (
  SELECT CountryOrRegion, ObservationDate, CAST(sum(c) AS BIGINT) AS Confirmed
  FROM peaks GROUP BY CountryOrRegion, ObservationDate),
new AS (
  SELECT CountryOrRegion, ObservationDate,
         CASE WHEN lag(ObservationDate) OVER w IS NULL THEN Confirmed ELSE Confirmed - lag(Confirmed) OVER w END AS NewCases
  FROM daily WINDOW w AS (PARTITION BY CountryOrRegion ORDER BY ObservationDate)),
bounds AS (SELECT max(ObservationDate) AS l FROM observations),
pts AS (
  SELECT CountryOrRegion, CAST(ObservationDate - (l - 27) AS DOUBLE) AS t, ln(1 + greatest(NewCases, 0)) AS y
  FROM new, bounds
  WHERE ObservationDate BETWEEN l - 27 AND l AND NewCases IS NOT NULL),
fit AS (SELECT CountryOrRegion, CAST(count(*) AS INTEGER) AS Points, regr_slope(y, t) AS Slope FROM pts GROUP BY 1)
SELECT CountryOrRegion, Points, Slope, CASE WHEN Slope > 0 THEN ln(2) / Slope END AS DoublingDays
FROM fit WHERE Points >= 7
