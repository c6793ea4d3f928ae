-- Per exact location: counter peaks, first and last date, stored rows.
SELECT CountryOrRegion, ProvinceOrState, max(Confirmed) AS MaxConfirmed, max(Deaths) AS MaxDeaths,
       max(Recovered) AS MaxRecovered, min(ObservationDate) AS FirstDate, max(ObservationDate) AS LastDate,
       count(*) AS Rows
FROM observations GROUP BY CountryOrRegion, ProvinceOrState
