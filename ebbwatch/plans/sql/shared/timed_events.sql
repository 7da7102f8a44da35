-- The clean events that have a time.
SELECT * FROM ({{clean_events}}) WHERE ts IS NOT NULL
