-- World cumulative confirmed per 'M-yyyy' month, ascending by value, ties by calendar month.
WITH peaks AS (
  SELECT CAST(date_trunc('month', ObservationDate) AS DATE) AS m, CountryOrRegion, ProvinceOrState,
         max(Confirmed) AS c
  FROM observations GROUP BY 1, 2, 3),
monthly AS (SELECT m, CAST(sum(c) AS BIGINT) AS cum FROM peaks GROUP BY m)
SELECT strftime(m, '%-m-%Y') AS Month, cum AS CumulativeMonthlyCases
FROM monthly ORDER BY cum ASC NULLS FIRST, m ASC NULLS FIRST
