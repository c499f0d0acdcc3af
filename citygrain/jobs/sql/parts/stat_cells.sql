-- Every field of the landed CSV files under its header, as text and read as each kind of number.
WITH split AS (
    SELECT file_name, line_no,
           regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1) AS fields
    FROM stat_lines
), cells AS (
    SELECT file_name, line_no, place,
           nullif(if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw), '') AS field
    FROM (SELECT *, unnest(fields) AS raw, generate_subscripts(fields, 1) AS place FROM split)
)
SELECT c.file_name, c.line_no, c.place, h.field AS header, c.field,
       TRY_CAST(regexp_extract(c.field, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS whole,
       TRY_CAST(regexp_extract(
           replace(c.field, ',', '.'), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)?) *$', 1
       ) AS DOUBLE) AS comma_number,
       if(contains(c.field, ','), NULL, comma_number) AS number
FROM cells c
JOIN cells h ON h.file_name = c.file_name AND h.place = c.place AND h.line_no = 1
WHERE c.line_no > 1
