-- The world monthly ratio extract as numbers, a missing ratio as 0, without the empty month.
SELECT _c0 AS Date,
       CASE WHEN regexp_full_match(trim(coalesce(_c3, '0')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(coalesce(_c3, '0')) AS DOUBLE) END AS CFR
FROM report_extracts WHERE extract = 'world_monthly_cfr.csv' AND _c0 IS NOT NULL
ORDER BY Date
