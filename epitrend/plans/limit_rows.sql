-- The ten most recent snapshots.
SELECT * FROM observations ORDER BY ObservationDate DESC NULLS LAST, SNo DESC NULLS LAST LIMIT 10
