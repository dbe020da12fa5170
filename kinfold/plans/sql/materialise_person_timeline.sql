-- Every participation with the event's point date, the person's age, ordinals and day gaps.
WITH pa AS ({{event_participants}}),
d AS ({{event_details}}),
pl AS ({{person_life}}),
x AS (
  SELECT pa.tree_id, pa.person_id, pa.event_id, pa.role, d.type, d.date_parsed, d.date_type,
         CASE WHEN pl.birth_date IS NULL OR d.date_parsed IS NULL OR pl.birth_date_type IN ('BEF', 'AFT')
                   OR d.date_type IN ('BEF', 'AFT') THEN NULL
              ELSE CAST(year(d.date_parsed) - year(pl.birth_date)
                        - CASE WHEN (month(d.date_parsed), day(d.date_parsed)) < (month(pl.birth_date), day(pl.birth_date)) THEN 1 ELSE 0 END AS INTEGER)
         END AS age,
         CASE WHEN d.date_parsed IS NULL OR d.date_type IN ('BEF', 'AFT') THEN NULL ELSE d.date_parsed END AS usable
  FROM pa
  JOIN d ON d.tree_id = pa.tree_id AND d.event_id = pa.event_id
  JOIN pl ON pl.tree_id = pa.tree_id AND pl.person_id = pa.person_id
),
o AS (
  SELECT *,
         CAST(row_number() OVER (PARTITION BY tree_id, person_id, type, role ORDER BY date_parsed NULLS FIRST, type, event_id) AS INTEGER) AS ordinal,
         CAST(row_number() OVER (PARTITION BY tree_id, person_id ORDER BY date_parsed NULLS FIRST, type, event_id) AS INTEGER) AS sequence,
         lag(usable) OVER (PARTITION BY tree_id, person_id, type, role ORDER BY date_parsed NULLS FIRST, type, event_id) AS prev_same,
         lag(usable) OVER (PARTITION BY tree_id, person_id ORDER BY date_parsed NULLS FIRST, type, event_id) AS prev_any
  FROM x
),
g AS (
  SELECT *, CAST(usable - prev_same AS INTEGER) AS days_since_same, CAST(usable - prev_any AS INTEGER) AS days_since_any FROM o
)
SELECT tree_id, person_id, event_id, role, type, date_parsed, age, ordinal, sequence,
       days_since_same,
       CASE WHEN days_since_same IS NULL THEN 'UNKNOWN' WHEN days_since_same = 0 THEN 'SAME_DAY'
            WHEN days_since_same <= 7 THEN 'DAYS' WHEN days_since_same <= 30 THEN 'WEEKS'
            WHEN days_since_same <= 365 THEN 'MONTHS' WHEN days_since_same <= 3650 THEN 'YEARS' ELSE 'DECADE_PLUS' END AS gap_same_bucket,
       days_since_any,
       CASE WHEN days_since_any IS NULL THEN 'UNKNOWN' WHEN days_since_any = 0 THEN 'SAME_DAY'
            WHEN days_since_any <= 7 THEN 'DAYS' WHEN days_since_any <= 30 THEN 'WEEKS'
            WHEN days_since_any <= 365 THEN 'MONTHS' WHEN days_since_any <= 3650 THEN 'YEARS' ELSE 'DECADE_PLUS' END AS gap_any_bucket
FROM g
