-- Ancestors by definition: an earlier line of the same record with a lower level than every line after it
-- up to and including this one.  Continuation children are folded into their owner line.
WITH filled AS ({{record_fill}}),
l AS (
  SELECT f.file_id, f.line_no, f.level, f.tag, f.record_xref, i.value
  FROM filled f JOIN ({{ingest_lines}}) i ON i.file_id = f.file_id AND i.line_no = f.line_no
  WHERE NOT i.malformed
),
anc AS (
  SELECT x.file_id, x.line_no, y.line_no AS a_line, y.level AS a_level, y.tag AS a_tag
  FROM l x JOIN l y ON y.file_id = x.file_id AND y.record_xref IS NOT DISTINCT FROM x.record_xref
       AND y.line_no < x.line_no AND y.level < x.level
  WHERE NOT EXISTS (
    SELECT 1 FROM l z WHERE z.file_id = x.file_id AND z.record_xref IS NOT DISTINCT FROM x.record_xref
      AND z.line_no > y.line_no AND z.line_no < x.line_no AND z.level <= y.level)
),
ctx AS (
  SELECT file_id, line_no,
         max(a_line) AS parent_line_no,
         max(CASE WHEN a_tag IN ('BIRT','BAPM','CHR','DEAT','BURI','CREM','PROB','CENS','EMIG','IMMI','NATU','MARR',
                                 'DIV','_SEPR','RESI','EDUC','OCCU','GRAD','RETI','EVEN','FACT','_MILT','_FUN',
                                 '_EMPLOY','_MDCL','NAME','SEX') THEN a_line END) AS ev_line,
         bool_or(a_tag IN ('SOUR','OBJE','REPO')) AS blocked,
         max(CASE WHEN a_tag = 'NOTE' THEN a_line END) AS note_line,
         max(CASE WHEN a_tag = 'SOUR' THEN a_line END) AS sour_line
  FROM anc GROUP BY file_id, line_no
),
ln AS (
  SELECT l.*, c.parent_line_no, c.ev_line, coalesce(c.blocked, false) AS blocked, c.note_line, c.sour_line
  FROM l LEFT JOIN ctx c ON c.file_id = l.file_id AND c.line_no = l.line_no
),
frag AS (
  SELECT file_id, parent_line_no AS line_no,
         string_agg(CASE WHEN tag = 'CONT' THEN chr(10) || coalesce(value, '') ELSE coalesce(value, '') END, ''
                    ORDER BY line_no) AS cont
  FROM ln WHERE tag IN ('CONC', 'CONT') AND parent_line_no IS NOT NULL GROUP BY ALL
)
SELECT f.file_id, f.line_no, f.level, f.tag, f.value, f.record_xref, f.parent_line_no,
       CASE WHEN f.tag IN ('BIRT','BAPM','CHR','DEAT','BURI','CREM','PROB','CENS','EMIG','IMMI','NATU','MARR',
                           'DIV','_SEPR','RESI','EDUC','OCCU','GRAD','RETI','EVEN','FACT','_MILT','_FUN',
                           '_EMPLOY','_MDCL','NAME','SEX') THEN f.line_no ELSE f.ev_line END AS event_line_no,
       CASE WHEN f.tag IN ('BIRT','BAPM','CHR','DEAT','BURI','CREM','PROB','CENS','EMIG','IMMI','NATU','MARR',
                           'DIV','_SEPR','RESI','EDUC','OCCU','GRAD','RETI','EVEN','FACT','_MILT','_FUN',
                           '_EMPLOY','_MDCL','NAME','SEX') THEN f.tag
            ELSE (SELECT tag FROM l WHERE l.file_id = f.file_id AND l.line_no = f.ev_line) END AS event_tag,
       f.blocked,
       CASE WHEN f.tag = 'NOTE' THEN f.line_no ELSE f.note_line END AS note_root_line_no,
       CASE WHEN (SELECT level FROM l WHERE l.file_id = f.file_id AND l.line_no = f.sour_line) = 0 THEN f.sour_line END
         AS source_root_line_no,
       CASE WHEN (SELECT level FROM l WHERE l.file_id = f.file_id AND l.line_no = f.sour_line) > 0 THEN f.sour_line END
         AS citation_root_line_no,
       coalesce(f.value, '') || coalesce(fr.cont, '') AS full_text
FROM ln f LEFT JOIN frag fr ON fr.file_id = f.file_id AND fr.line_no = f.line_no
WHERE f.tag NOT IN ('CONC', 'CONT')
