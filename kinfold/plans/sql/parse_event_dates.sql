-- Free-text event dates as closed intervals with type, precision and confidence.
WITH ev AS ({{generate_events}}),
c AS (
  SELECT tree_id, event_id, date_raw,
         trim(regexp_replace(replace(upper(date_raw), '.', ''), '\s+', ' ', 'g')) AS t
  FROM ev WHERE date_raw IS NOT NULL
),
k AS (
  SELECT *, regexp_full_match(t, 'BET .+ AND .+|FROM .+ TO .+') AS is_range,
         regexp_extract(t, '^(ABT|EST|CAL|BEF|AFT) ', 1) AS pre
  FROM c
),
parts AS (
  SELECT tree_id, event_id, 'a' AS part, regexp_extract(t, '^(BET|FROM) (.+) (AND|TO) (.+)$', 2) AS s FROM k WHERE is_range
  UNION ALL
  SELECT tree_id, event_id, 'b', regexp_extract(t, '^(BET|FROM) (.+) (AND|TO) (.+)$', 4) FROM k WHERE is_range
  UNION ALL
  SELECT tree_id, event_id, 's', CASE WHEN pre <> '' THEN substr(t, length(pre) + 2) ELSE t END FROM k WHERE NOT is_range
),
m AS (
  SELECT *,
         CASE WHEN regexp_full_match(s, '[0-9]{1,2} [A-Z]+ [0-9]{4}') THEN 'DAY'
              WHEN regexp_full_match(s, '[A-Z]+ [0-9]{4}') THEN 'MONTH'
              WHEN regexp_full_match(s, '[0-9]{4}') THEN 'YEAR' END AS form,
         CASE regexp_extract(s, '([A-Z]+)', 1)
              WHEN 'JAN' THEN 1 WHEN 'JANUARY' THEN 1 WHEN 'FEB' THEN 2 WHEN 'FEBRUARY' THEN 2 WHEN 'MAR' THEN 3
              WHEN 'MARCH' THEN 3 WHEN 'APR' THEN 4 WHEN 'APRIL' THEN 4 WHEN 'MAY' THEN 5 WHEN 'JUN' THEN 6
              WHEN 'JUNE' THEN 6 WHEN 'JUL' THEN 7 WHEN 'JULY' THEN 7 WHEN 'AUG' THEN 8 WHEN 'AUGUST' THEN 8
              WHEN 'SEP' THEN 9 WHEN 'SEPTEMBER' THEN 9 WHEN 'OCT' THEN 10 WHEN 'OCTOBER' THEN 10
              WHEN 'NOV' THEN 11 WHEN 'NOVEMBER' THEN 11 WHEN 'DEC' THEN 12 WHEN 'DECEMBER' THEN 12 END AS mon,
         TRY_CAST(regexp_extract(s, '([0-9]{4})$', 1) AS INTEGER) AS y,
         TRY_CAST(regexp_extract(s, '^([0-9]{1,2}) ', 1) AS INTEGER) AS d
  FROM parts
),
spans AS (
  SELECT tree_id, event_id, part,
         CASE WHEN form = 'DAY' AND mon IS NOT NULL
                   THEN CAST(try_strptime(printf('%04d-%02d-%02d', y, mon, d), '%Y-%m-%d') AS DATE)
              WHEN form = 'MONTH' AND mon IS NOT NULL THEN make_date(y, mon, 1)
              WHEN form = 'YEAR' THEN make_date(y, 1, 1) END AS st,
         form, mon, y
  FROM m
),
spans2 AS (
  SELECT *, CASE WHEN st IS NULL THEN NULL WHEN form = 'DAY' THEN st WHEN form = 'MONTH' THEN last_day(st)
                 ELSE make_date(y, 12, 31) END AS en,
         CASE WHEN st IS NOT NULL THEN form END AS prec
  FROM spans
),
w AS (
  SELECT k.tree_id, k.event_id, k.date_raw, k.is_range, CASE WHEN k.is_range THEN 'RANGE' WHEN k.pre <> '' THEN k.pre ELSE 'EXACT' END AS typ,
         a.st AS a_st, b.en AS b_en, s.st, s.en, s.prec, s.y
  FROM k
  LEFT JOIN spans2 a ON a.tree_id = k.tree_id AND a.event_id = k.event_id AND a.part = 'a'
  LEFT JOIN spans2 b ON b.tree_id = k.tree_id AND b.event_id = k.event_id AND b.part = 'b'
  LEFT JOIN spans2 s ON s.tree_id = k.tree_id AND s.event_id = k.event_id AND s.part = 's'
)
SELECT tree_id, event_id, date_raw, typ AS date_type,
       CASE WHEN is_range THEN a_st
            WHEN st IS NULL THEN NULL
            WHEN typ = 'BEF' THEN DATE '0001-01-01'
            WHEN typ = 'ABT' AND prec = 'YEAR' THEN make_date(y - 1, 1, 1)
            WHEN typ = 'ABT' AND prec = 'MONTH' THEN greatest(CAST(st - INTERVAL 1 MONTH AS DATE), make_date(y, 1, 1))
            ELSE st END AS date_start,
       CASE WHEN is_range THEN b_en
            WHEN st IS NULL THEN NULL
            WHEN typ = 'AFT' THEN DATE '9999-12-31'
            WHEN typ = 'ABT' AND prec = 'YEAR' THEN make_date(y + 1, 12, 31)
            WHEN typ = 'ABT' AND prec = 'MONTH' THEN least(last_day(CAST(st + INTERVAL 1 MONTH AS DATE)), make_date(y, 12, 31))
            ELSE en END AS date_end,
       CASE WHEN is_range THEN 'RANGE' ELSE prec END AS precision,
       CASE WHEN is_range THEN (CASE WHEN a_st IS NOT NULL AND b_en IS NOT NULL THEN 'HIGH' ELSE 'LOW' END)
            WHEN st IS NOT NULL THEN 'HIGH' ELSE 'LOW' END AS confidence
FROM w
