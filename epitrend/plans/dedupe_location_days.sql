-- One row per dated location-day: latest readable LastUpdate, then largest SNo.
WITH t AS (
  SELECT *, coalesce(try_strptime(LastUpdate, '%Y-%m-%d %H:%M:%S'), try_strptime(LastUpdate, '%m/%d/%Y %H:%M'),
                     try_strptime(LastUpdate, '%Y-%m-%dT%H:%M:%S')) AS ts
  FROM observations WHERE ObservationDate IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY ObservationDate, CountryOrRegion, ProvinceOrState
                               ORDER BY ts DESC NULLS LAST, SNo DESC NULLS LAST) AS rn
  FROM t)
SELECT SNo, ObservationDate, ProvinceOrState, CountryOrRegion, LastUpdate, Confirmed, Deaths, Recovered
FROM r WHERE rn = 1
