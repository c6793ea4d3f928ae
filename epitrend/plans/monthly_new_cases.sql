-- World new cases per month: the step from the next smaller monthly total.
WITH peaks AS (
  SELECT CAST(date_trunc('month', ObservationDate) AS DATE) AS m, CountryOrRegion, ProvinceOrState,
         max(Confirmed) AS c
  FROM observations GROUP BY 1, 2, 3),
monthly AS (SELECT m, CAST(sum(c) AS BIGINT) AS cum FROM peaks GROUP BY m)
SELECT strftime(m, '%-m-%Y') AS Month,
       CAST(cum - coalesce(lag(cum) OVER (ORDER BY cum ASC NULLS FIRST, m ASC NULLS FIRST), 0) AS BIGINT) AS NewCases
FROM monthly ORDER BY cum ASC NULLS FIRST, m ASC NULLS FIRST
