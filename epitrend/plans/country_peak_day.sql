-- Per country: the largest daily new cases and the earliest day with it.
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
best AS (SELECT CountryOrRegion, max(NewCases) AS PeakNewCases FROM new GROUP BY CountryOrRegion)
SELECT b.CountryOrRegion,
       (SELECT min(n.ObservationDate) FROM new n
         WHERE n.CountryOrRegion IS NOT DISTINCT FROM b.CountryOrRegion AND n.NewCases = b.PeakNewCases) AS PeakDate,
       b.PeakNewCases
FROM best b
