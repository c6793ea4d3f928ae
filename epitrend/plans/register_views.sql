-- The observation table read back through a view.
SELECT SNo, ObservationDate, ProvinceOrState, CountryOrRegion, LastUpdate, Confirmed, Deaths, Recovered
FROM observations
