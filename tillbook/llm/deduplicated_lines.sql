WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER onward AS last_line,
           [content, lead(content) OVER onward, lead(content, 2) OVER onward] AS contents
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines) WHERE content != ''
    WINDOW onward AS (PARTITION BY doc_id ORDER BY number)
    QUALIFY last_line IS NOT NULL
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number, true AS gone
    FROM (FROM windows QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1)
),
rebuilt AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL) AS rest,
           count(*) AS n_lines, count(gone) AS n_removed_lines
    FROM lines LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, if(text IS NULL, NULL, coalesce(rest, '')) AS text, n_lines, n_removed_lines
FROM documents JOIN rebuilt USING (doc_id)
