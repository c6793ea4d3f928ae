-- Rows whose Deaths / Confirmed is above 0.05.
SELECT * FROM observations WHERE CAST(Deaths AS DOUBLE) / NULLIF(Confirmed, 0) > 0.05
