-- Each data line with the column names of its file.
-- uses: export_fields
SELECT *, coalesce(len(fields) = len(names), FALSE) AS has_shape
FROM export_fields
LEFT JOIN (SELECT file_name, fields AS names FROM export_fields WHERE line_no = 1) USING (file_name)
WHERE line_no > 1
