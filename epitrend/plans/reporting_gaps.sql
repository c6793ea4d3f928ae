-- Per location: span, reported days, missing days and longest run of unreported days.
WITH d AS (
  SELECT DISTINCT CountryOrRegion, ProvinceOrState, ObservationDate FROM observations
  WHERE ObservationDate IS NOT NULL),
g AS (
  SELECT *, ObservationDate - lag(ObservationDate) OVER (PARTITION BY CountryOrRegion, ProvinceOrState
                                                         ORDER BY ObservationDate) - 1 AS gap
  FROM d)
SELECT CountryOrRegion, ProvinceOrState, min(ObservationDate) AS FirstDate, max(ObservationDate) AS LastDate,
       count(*) AS ReportedDays,
       CAST(max(ObservationDate) - min(ObservationDate) + 1 - count(*) AS BIGINT) AS MissingDays,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS LongestGap
FROM g GROUP BY CountryOrRegion, ProvinceOrState
