-- Per country and date: sums of location day peaks and reporting locations.
WITH peaks AS (
  SELECT CountryOrRegion, ObservationDate, max(Confirmed) AS c, max(Deaths) AS d, max(Recovered) AS r
  FROM observations WHERE ObservationDate IS NOT NULL
  GROUP BY CountryOrRegion, ProvinceOrState, ObservationDate)
SELECT CountryOrRegion, ObservationDate, CAST(sum(c) AS BIGINT) AS Confirmed, CAST(sum(d) AS BIGINT) AS Deaths,
       CAST(sum(r) AS BIGINT) AS Recovered, count(*) AS Locations
FROM peaks GROUP BY CountryOrRegion, ObservationDate
