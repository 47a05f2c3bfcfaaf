-- Every delivered line with its fields, which are null if it has a stray or unclosed quote.
WITH marked AS (
    SELECT *, IF(starts_with(file_name, 'train'), 'train', 'score') AS dataset,
           line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
           regexp_replace(line_text, IF(is_header, '\A\x{FEFF}|\r\z', '\r\z'), '', 'g') AS text
    FROM policy_csv_lines
),
cut AS (
    SELECT *, regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^",]*)', 1) AS pieces FROM marked
)
SELECT * EXCLUDE pieces,
       IF(array_to_string(pieces, ',') = text,
          [IF(starts_with(p, '"'), replace(p[2:-2], '""', '"'), p) FOR p IN pieces], NULL) AS fields
FROM cut
