-- Selected and renamed columns.
SELECT CountryOrRegion AS Country, ProvinceOrState AS Province, ObservationDate AS Day, Confirmed AS Cases
FROM observations
