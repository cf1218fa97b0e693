-- Each table's latest distinct schema capture before 2027-01-01 06:30 UTC.
WITH snaps AS (
    SELECT DISTINCT dataset, table_name, captured_at, ordinal, column_name, data_type, mode
    FROM schema_snapshots WHERE captured_at < TIMESTAMPTZ '2027-01-01 06:30:00+00'
),
latest AS (SELECT dataset, table_name, max(captured_at) AS captured_at FROM snaps GROUP BY 1, 2)
SELECT s.* FROM snaps s JOIN latest l USING (dataset, table_name, captured_at)
