-- Each document without the lines that over a tenth, and at least three, of its source's documents hold.
WITH pages AS (
    SELECT *, coalesce(source, '') AS host, string_split(text, chr(10)) AS lines, count(*) OVER same_host AS host_pages
    FROM documents
    WINDOW same_host AS (PARTITION BY coalesce(source, ''))
),
lines AS (
    SELECT doc_id, host, host_pages, number, line, trim(line, E' \t\r') AS content
    FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM pages)
),
boilerplate AS (
    SELECT host, content
    FROM lines
    WHERE content <> ''
    GROUP BY host, host_pages, content
    HAVING count(DISTINCT doc_id) >= 3 AND count(DISTINCT doc_id) / host_pages > 0.1
),
remaining AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(line, chr(10) ORDER BY number) AS kept
    FROM lines
    ANTI JOIN boilerplate USING (host, content)
    GROUP BY doc_id
)
SELECT
    doc_id,
    source,
    coalesce(len(lines), 0) AS n_lines,
    n_lines - coalesce(n_kept, 0) AS n_removed_lines,
    CASE WHEN text IS NOT NULL THEN coalesce(kept, '') END AS text
FROM pages
LEFT JOIN remaining USING (doc_id)
