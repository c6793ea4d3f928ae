-- The observation table as stored.
SELECT SNo, ObservationDate, ProvinceOrState, CountryOrRegion, LastUpdate, Confirmed, Deaths, Recovered
FROM observations
