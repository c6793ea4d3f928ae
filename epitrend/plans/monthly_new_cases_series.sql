-- Monthly world new cases extract as doubles, without the empty month.
SELECT _c0 AS Date,
       CASE WHEN regexp_full_match(trim(_c1), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(_c1) AS DOUBLE) END AS New_Cases
FROM report_extracts WHERE extract = 'monthly_new_cases.csv' AND _c0 IS NOT NULL
