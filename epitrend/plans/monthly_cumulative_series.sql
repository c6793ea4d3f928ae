-- Monthly world cumulative cases extract as integers, without the empty month.
SELECT _c0 AS Date,
       CASE WHEN regexp_full_match(trim(_c1), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(CAST(trim(_c1) AS DOUBLE) AS BIGINT) END AS Cumulative_Cases
FROM report_extracts WHERE extract = 'monthly_cumulative_cases.csv' AND _c0 IS NOT NULL
