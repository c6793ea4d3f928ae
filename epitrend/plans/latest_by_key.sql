-- Each location's largest Confirmed on its own latest date.
WITH d AS (
  SELECT CountryOrRegion, ProvinceOrState, ObservationDate, max(Confirmed) AS Confirmed
  FROM observations GROUP BY 1, 2, 3),
l AS (SELECT CountryOrRegion, ProvinceOrState, max(ObservationDate) AS m FROM d GROUP BY 1, 2)
SELECT l.CountryOrRegion, l.ProvinceOrState, d.Confirmed, l.m AS ObservationDate
FROM l LEFT JOIN d ON d.CountryOrRegion IS NOT DISTINCT FROM l.CountryOrRegion
                  AND d.ProvinceOrState IS NOT DISTINCT FROM l.ProvinceOrState AND d.ObservationDate = l.m
