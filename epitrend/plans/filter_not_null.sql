-- Rows with an observation date.
SELECT * FROM observations WHERE ObservationDate IS NOT NULL
