-- Each non-empty export line as a list of unquoted fields, null if its quoting is broken.
SELECT
    file_name,
    line_no,
    feed,
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') THEN
        list_transform(
            regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",][^,]*|),'),
            lambda field: CASE WHEN field[1] = '"' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END
        )
    END AS fields
FROM export_lines
WHERE line_text <> ''
