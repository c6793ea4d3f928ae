-- Per location: hours from the snapshot day's start to the last update, over rows with a readable update.
WITH r AS (
  SELECT CountryOrRegion, ProvinceOrState,
         (epoch(coalesce(try_strptime(LastUpdate, '%Y-%m-%d %H:%M:%S'), try_strptime(LastUpdate, '%m/%d/%Y %H:%M'),
                         try_strptime(LastUpdate, '%Y-%m-%dT%H:%M:%S')))
          - epoch(CAST(ObservationDate AS TIMESTAMP))) / 3600.0 AS lag
  FROM observations WHERE ObservationDate IS NOT NULL)
SELECT CountryOrRegion, ProvinceOrState, count(*) AS Reports, avg(lag) AS AvgLagHours, max(lag) AS MaxLagHours,
       count(*) FILTER (WHERE lag > 48) AS LateReports
FROM r WHERE lag IS NOT NULL GROUP BY CountryOrRegion, ProvinceOrState
