-- Each event with the variant of its exact raw place text (a variant's id is the SHA-256 of that text).
WITH ev AS ({{generate_events}})
SELECT tree_id, event_id, place_raw, CASE WHEN place_raw IS NOT NULL THEN sha256(place_raw) END AS variant_id
FROM ev
