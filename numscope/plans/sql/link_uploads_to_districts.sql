-- Good upload lines with the district that their label names, if only one does.
WITH lines AS (
    ${ingest_csv_uploads}
),
names AS (
    SELECT nullif(lower(trim(regexp_replace(district_name, ' +', ' ', 'g'))), '') AS name,
           count(DISTINCT district_id) AS n, min(district_id) AS only_one
    FROM district_rates GROUP BY ALL
)
SELECT file_id, line_no, label, coalesce(n, 0) AS n_districts, CASE WHEN n = 1 THEN only_one END AS district_id
FROM lines LEFT JOIN names ON name = nullif(lower(trim(regexp_replace(label, ' +', ' ', 'g'))), '')
