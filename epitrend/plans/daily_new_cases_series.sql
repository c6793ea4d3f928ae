-- Every line of the daily new-cases extract, typed, largest first.
SELECT _c0 AS Day,
       CASE WHEN regexp_full_match(trim(_c1), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(CAST(trim(_c1) AS DOUBLE) AS BIGINT) END AS NewCases
FROM report_extracts WHERE extract = 'daily_new_cases.csv'
ORDER BY NewCases DESC NULLS LAST
