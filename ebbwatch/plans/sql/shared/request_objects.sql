-- The requests, once each, whose body is one JSON object.
SELECT DISTINCT request_id AS id, received_at, body AS doc FROM score_requests
WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
