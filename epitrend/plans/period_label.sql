-- Every observation date with its day, month and ISO month labels.
SELECT DISTINCT ObservationDate, strftime(ObservationDate, '%-m-%-d-%Y') AS Day,
       strftime(ObservationDate, '%-m-%Y') AS Month, strftime(ObservationDate, '%Y-%m') AS IsoMonth
FROM observations WHERE ObservationDate IS NOT NULL
