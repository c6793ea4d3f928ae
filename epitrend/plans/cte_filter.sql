-- Rows of one country with Confirmed above 1000, through a named subquery.
WITH country AS (SELECT * FROM observations WHERE CountryOrRegion = 'Junbarnevesh')
SELECT * FROM country WHERE Confirmed > 1000
