-- The clean events of both logs.
{{clean_events}}
