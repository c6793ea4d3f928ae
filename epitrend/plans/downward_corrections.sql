-- Every fall of a location's daily counter peak below its previous known value.
WITH peaks AS (
  SELECT CountryOrRegion, ProvinceOrState, ObservationDate,
         max(Confirmed) AS Confirmed, max(Deaths) AS Deaths, max(Recovered) AS Recovered
  FROM observations WHERE ObservationDate IS NOT NULL GROUP BY 1, 2, 3),
long AS (
  UNPIVOT peaks ON Confirmed, Deaths, Recovered INTO NAME Measure VALUE Current),
prev AS (
  SELECT *, lag(ObservationDate) OVER w AS PreviousDate, lag(Current) OVER w AS Previous
  FROM long WINDOW w AS (PARTITION BY CountryOrRegion, ProvinceOrState, Measure ORDER BY ObservationDate))
SELECT CountryOrRegion, ProvinceOrState, ObservationDate, Measure, PreviousDate, Previous, Current
FROM prev WHERE Current < Previous
