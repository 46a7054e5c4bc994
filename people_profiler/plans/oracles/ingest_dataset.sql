WITH u AS (SELECT upload_id, owner_id, kind, uploaded_at,
                  CAST(owner_id AS VARCHAR) || '_' || lower(replace(table_name, ' ', '_')) AS topic FROM uploads),
fc AS (SELECT topic, upload_id AS first_create FROM (
         SELECT topic, upload_id, row_number() OVER (PARTITION BY topic ORDER BY uploaded_at, upload_id) AS rn
         FROM u WHERE kind = 'create') x WHERE rn = 1),
d AS (SELECT u.*, coalesce(u.kind <> 'create' OR u.upload_id = fc.first_create, false) AS accepted
      FROM u LEFT JOIN fc ON fc.topic = u.topic),
n AS (SELECT upload_id, count(DISTINCT line_no) AS n_lines FROM upload_lines GROUP BY upload_id)
SELECT d.upload_id AS upload_id, d.topic AS topic, d.accepted AS accepted,
       CASE WHEN NOT d.accepted THEN 'duplicate_name' END AS reason, coalesce(n.n_lines, 0) AS n_lines
FROM d LEFT JOIN n ON n.upload_id = d.upload_id
