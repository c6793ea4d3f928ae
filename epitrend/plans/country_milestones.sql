-- Per country: first report, first case, first death, first day with 1,000 cases.
WITH peaks AS (
  SELECT CountryOrRegion, ObservationDate, max(Confirmed) AS c, max(Deaths) AS d
  FROM observations WHERE ObservationDate IS NOT NULL
  GROUP BY CountryOrRegion, ProvinceOrState, ObservationDate),
daily AS (
  SELECT CountryOrRegion, ObservationDate, sum(c) AS Confirmed, sum(d) AS Deaths
  FROM peaks GROUP BY CountryOrRegion, ObservationDate)
SELECT CountryOrRegion, min(ObservationDate) AS FirstReportDate,
       min(ObservationDate) FILTER (WHERE Confirmed > 0) AS FirstCaseDate,
       min(ObservationDate) FILTER (WHERE Deaths > 0) AS FirstDeathDate,
       min(ObservationDate) FILTER (WHERE Confirmed >= 1000) AS Date1000
FROM daily GROUP BY CountryOrRegion
