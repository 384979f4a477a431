-- Every upload line after the header that cannot be parsed, with the reason.
WITH cleaned AS (
    SELECT file_id, line_no, line,
           CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '')
                ELSE regexp_replace(line, '\r$', '') END AS clean
    FROM csv_lines
),
fielded AS (
    SELECT *, list_transform(regexp_extract_all(',' || clean, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                             lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                            THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
    FROM cleaned
),
heads AS (SELECT file_id, clean AS header, fields AS hfields FROM fielded WHERE line_no = 1),
body AS (SELECT f.*, h.header FROM fielded f LEFT JOIN heads h USING (file_id) WHERE f.line_no > 1),
tokens AS (
    SELECT *, trim(fields[2]) AS t1, trim(fields[3]) AS t2, trim(fields[4]) AS t3, trim(fields[5]) AS t4
    FROM body
),
typed AS (
    SELECT *,
        CASE WHEN lower(t1) IN ('', 'na', 'n/a', 'nan') THEN NULL WHEN regexp_full_match(t1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t1 AS DOUBLE) END AS murder,
        CASE WHEN lower(t2) IN ('', 'na', 'n/a', 'nan') THEN NULL WHEN regexp_full_match(t2, '[+-]?[0-9]+') THEN TRY_CAST(t2 AS INTEGER) END AS assault,
        CASE WHEN lower(t3) IN ('', 'na', 'n/a', 'nan') THEN NULL WHEN regexp_full_match(t3, '[+-]?[0-9]+') THEN TRY_CAST(t3 AS INTEGER) END AS urban_pop,
        CASE WHEN lower(t4) IN ('', 'na', 'n/a', 'nan') THEN NULL WHEN regexp_full_match(t4, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t4 AS DOUBLE) END AS rape,
        (lower(t1) NOT IN ('', 'na', 'n/a', 'nan') AND NOT coalesce(regexp_full_match(t1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(t1 AS DOUBLE) IS NOT NULL, false))
        OR (lower(t2) NOT IN ('', 'na', 'n/a', 'nan') AND NOT coalesce(regexp_full_match(t2, '[+-]?[0-9]+') AND TRY_CAST(t2 AS INTEGER) IS NOT NULL, false))
        OR (lower(t3) NOT IN ('', 'na', 'n/a', 'nan') AND NOT coalesce(regexp_full_match(t3, '[+-]?[0-9]+') AND TRY_CAST(t3 AS INTEGER) IS NOT NULL, false))
        OR (lower(t4) NOT IN ('', 'na', 'n/a', 'nan') AND NOT coalesce(regexp_full_match(t4, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(t4 AS DOUBLE) IS NOT NULL, false)) AS bad
    FROM tokens
),
classified AS (
    SELECT *, CASE
        WHEN trim(clean) = '' THEN 'empty'
        WHEN lower(trim(clean)) = lower(trim(header)) THEN 'header'
        WHEN len(fields) <> 5 THEN 'field_count'
        WHEN bad THEN 'not_numeric'
    END AS reason
    FROM typed
)
SELECT file_id, line_no, reason, line FROM classified WHERE reason IS NOT NULL
