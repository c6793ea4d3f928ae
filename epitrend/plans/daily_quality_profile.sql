-- Per snapshot day: rows, NULL counts, repeated rows, distinct locations and unreadable update times.
WITH g AS (
  SELECT ObservationDate, count(*) AS Rows,
         count(*) FILTER (WHERE Confirmed IS NULL) AS NullConfirmed,
         count(*) FILTER (WHERE Deaths IS NULL) AS NullDeaths,
         count(*) FILTER (WHERE Recovered IS NULL) AS NullRecovered,
         count(*) FILTER (WHERE ProvinceOrState IS NULL) AS NullProvince,
         count(*) FILTER (WHERE coalesce(try_strptime(LastUpdate, '%Y-%m-%d %H:%M:%S'),
                                         try_strptime(LastUpdate, '%m/%d/%Y %H:%M'),
                                         try_strptime(LastUpdate, '%Y-%m-%dT%H:%M:%S')) IS NULL) AS BadUpdate
  FROM observations GROUP BY ObservationDate),
dr AS (SELECT ObservationDate, count(*) AS n FROM (SELECT DISTINCT * FROM observations) GROUP BY 1),
loc AS (
  SELECT ObservationDate, count(*) AS n
  FROM (SELECT DISTINCT ObservationDate, CountryOrRegion, ProvinceOrState FROM observations) GROUP BY 1)
SELECT g.ObservationDate, g.Rows, g.NullConfirmed, g.NullDeaths, g.NullRecovered, g.NullProvince,
       g.Rows - dr.n AS RepeatRows, loc.n AS Locations, g.BadUpdate
FROM g JOIN dr ON dr.ObservationDate IS NOT DISTINCT FROM g.ObservationDate
       JOIN loc ON loc.ObservationDate IS NOT DISTINCT FROM g.ObservationDate
