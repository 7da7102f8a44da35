-- The answer to each request, and the model that gave it.
SELECT * EXCLUDE (received_at), ({{live_run}}) AS run_id FROM ({{scored_requests}})
