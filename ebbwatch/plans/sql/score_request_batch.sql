-- The answer to each request.
SELECT * EXCLUDE (received_at) FROM ({{scored_requests}})
