-- Distinct raw places per tree: NFKD, separators to commas, trimmed tokens, expanded abbreviations,
-- match key without marks or punctuation, country from the last token, and a cleaning level.
WITH ev AS ({{generate_events}}),
c AS (SELECT tree_id, place_raw, count(*) AS event_count FROM ev WHERE place_raw IS NOT NULL GROUP BY ALL),
tok AS (
  SELECT *, list_transform(
           list_filter(list_transform(string_split(replace(replace(trim(regexp_replace(nfkd(place_raw), '\s+', ' ', 'g')), ';', ','), '/', ','), ','), lambda x: trim(x)), lambda x: x <> ''),
           lambda x: CASE lower(x) WHEN 'st.' THEN 'St' WHEN 'co.' THEN 'County' WHEN 'nr' THEN 'Near' ELSE x END) AS toks
  FROM c
),
d AS (
  SELECT *, array_to_string(toks, ', ') AS display, CAST(len(toks) AS INTEGER) AS token_count,
         CASE lower(toks[-1])
           WHEN 'england' THEN 'England' WHEN 'scotland' THEN 'Scotland' WHEN 'wales' THEN 'Wales'
           WHEN 'ireland' THEN 'Ireland' WHEN 'eire' THEN 'Ireland' WHEN 'uk' THEN 'United Kingdom'
           WHEN 'u.k.' THEN 'United Kingdom' WHEN 'united kingdom' THEN 'United Kingdom'
           WHEN 'usa' THEN 'United States' WHEN 'united states' THEN 'United States'
           WHEN 'canada' THEN 'Canada' WHEN 'australia' THEN 'Australia' END AS country
  FROM tok
)
SELECT tree_id, sha256(place_raw) AS variant_id, place_raw, display,
       CASE WHEN token_count > 0 THEN trim(regexp_replace(regexp_replace(lower(display), '[\p{M}\p{P}]', '', 'g'), '\s+', ' ', 'g')) END AS place_key,
       token_count, country,
       CASE WHEN token_count = 0 THEN 'RAW' WHEN country IS NOT NULL THEN 'INFERRED'
            WHEN token_count > 1 THEN 'TOKENISED' ELSE 'CLEANED' END AS level,
       event_count
FROM d
