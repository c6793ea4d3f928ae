-- One summed deaths value per country key of the country-deaths extract.
SELECT _c0 AS Country,
       CAST(sum(CASE WHEN regexp_full_match(trim(_c1), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN CAST(CAST(trim(_c1) AS DOUBLE) AS BIGINT) END) AS BIGINT) AS Deaths
FROM report_extracts WHERE extract = 'country_deaths.csv'
GROUP BY _c0
