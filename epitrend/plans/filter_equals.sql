-- Rows of one country, by exact name.
SELECT * FROM observations WHERE CountryOrRegion = 'Junbarnevesh'
