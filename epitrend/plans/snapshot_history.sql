-- Versions of each location day's counts with the time each was valid.
WITH r AS (
  SELECT *, coalesce(try_strptime(LastUpdate, '%Y-%m-%d %H:%M:%S'), try_strptime(LastUpdate, '%m/%d/%Y %H:%M'),
                     try_strptime(LastUpdate, '%Y-%m-%dT%H:%M:%S')) AS t
  FROM observations WHERE ObservationDate IS NOT NULL),
l AS (
  SELECT * FROM r
  QUALIFY row_number() OVER (PARTITION BY ObservationDate, CountryOrRegion, ProvinceOrState, t
                             ORDER BY SNo DESC NULLS LAST) = 1),
v AS (
  SELECT * FROM l
  WINDOW w AS (PARTITION BY ObservationDate, CountryOrRegion, ProvinceOrState ORDER BY t NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR Confirmed IS DISTINCT FROM lag(Confirmed) OVER w
       OR Deaths IS DISTINCT FROM lag(Deaths) OVER w OR Recovered IS DISTINCT FROM lag(Recovered) OVER w)
SELECT ObservationDate, CountryOrRegion, ProvinceOrState, Confirmed, Deaths, Recovered, t AS ValidFrom,
       lead(t) OVER (PARTITION BY ObservationDate, CountryOrRegion, ProvinceOrState ORDER BY t NULLS FIRST) AS ValidTo
FROM v
