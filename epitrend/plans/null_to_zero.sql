-- Snapshots with NULL counters shown as 0.
SELECT SNo, ObservationDate, ProvinceOrState, CountryOrRegion, LastUpdate,
       coalesce(Confirmed, 0) AS Confirmed, coalesce(Deaths, 0) AS Deaths, coalesce(Recovered, 0) AS Recovered
FROM observations
