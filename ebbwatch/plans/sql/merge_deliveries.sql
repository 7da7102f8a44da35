-- The clean events after all deliveries.
{{merged_events}}
