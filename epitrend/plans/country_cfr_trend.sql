-- One country's monthly ratios from the country-month extract, a missing ratio as 0.
SELECT _c1 AS Month,
       CASE WHEN regexp_full_match(trim(coalesce(_c2, '0')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(coalesce(_c2, '0')) AS DOUBLE) END AS cfr
FROM report_extracts
WHERE extract = 'country_month_cfr.csv' AND _c0 = 'Junbarnevesh'
ORDER BY Month NULLS FIRST
