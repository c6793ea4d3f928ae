-- Seven-day trailing mean of each country's daily new cases over the days it reported.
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
  FROM daily WINDOW w AS (PARTITION BY CountryOrRegion ORDER BY ObservationDate))
SELECT a.CountryOrRegion, a.ObservationDate, avg(b.NewCases) AS AvgNewCases7, CAST(count(b.NewCases) AS INTEGER) AS Days
FROM new a JOIN new b
  ON b.CountryOrRegion IS NOT DISTINCT FROM a.CountryOrRegion
 AND b.ObservationDate BETWEEN a.ObservationDate - 6 AND a.ObservationDate
GROUP BY a.CountryOrRegion, a.ObservationDate
