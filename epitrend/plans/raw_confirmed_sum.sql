-- Plain sum of Confirmed over every stored row.
SELECT CAST(sum(Confirmed) AS BIGINT) AS TotalConfirmed FROM observations
