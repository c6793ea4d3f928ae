-- Location-days stored more than once and the number of distinct count triples among them.
WITH v AS (
  SELECT CountryOrRegion, ProvinceOrState, ObservationDate, Confirmed, Deaths, Recovered, count(*) AS n
  FROM observations WHERE ObservationDate IS NOT NULL GROUP BY ALL)
SELECT CountryOrRegion, ProvinceOrState, ObservationDate, CAST(sum(n) AS BIGINT) AS Rows, count(*) AS Versions,
       count(*) > 1 AS Conflict, min(Confirmed) AS MinConfirmed, max(Confirmed) AS MaxConfirmed
FROM v GROUP BY CountryOrRegion, ProvinceOrState, ObservationDate
HAVING sum(n) > 1
