-- Report requests replayed in order per dataset: 'missing' without an
-- accepted upload at or before the request, 'compute' on reload or when no
-- report exists yet (reports are made at the accepted create and at each
-- computing request), else 'reuse'; stale when an accepted upload arrived
-- after the report and at or before the request.
WITH u AS (SELECT upload_id, kind, uploaded_at,
                  CAST(owner_id AS VARCHAR) || '_' || lower(replace(table_name, ' ', '_')) AS topic FROM uploads),
fc AS (SELECT topic, upload_id AS first_create FROM (
         SELECT topic, upload_id, row_number() OVER (PARTITION BY topic ORDER BY uploaded_at, upload_id) AS rn
         FROM u WHERE kind = 'create') x WHERE rn = 1),
a AS (SELECT u.* FROM u LEFT JOIN fc ON fc.topic = u.topic WHERE u.kind <> 'create' OR u.upload_id = fc.first_create),
cr AS (SELECT topic, min(uploaded_at) AS create_at FROM a WHERE kind = 'create' GROUP BY topic),
q AS (SELECT r.request_id, CAST(r.owner_id AS VARCHAR) || '_' || lower(replace(r.table_name, ' ', '_')) AS topic,
             r.reload, r.requested_at FROM report_requests r),
q2 AS (SELECT q.*, (SELECT max(uploaded_at) FROM a WHERE a.topic = q.topic AND a.uploaded_at <= q.requested_at) AS last_up,
              cr.create_at FROM q LEFT JOIN cr ON cr.topic = q.topic),
q3 AS (SELECT *, last_up IS NOT NULL AS nonmiss,
              count(*) FILTER (WHERE last_up IS NOT NULL) OVER (PARTITION BY topic ORDER BY requested_at, request_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_nonmiss
       FROM q2),
q4 AS (SELECT *, CASE WHEN NOT nonmiss THEN 'missing'
                      WHEN reload OR ((create_at IS NULL OR create_at > requested_at) AND coalesce(earlier_nonmiss, 0) = 0)
                        THEN 'compute' ELSE 'reuse' END AS action FROM q3),
q5 AS (SELECT *, max(CASE WHEN action = 'compute' THEN requested_at END) OVER (PARTITION BY topic
                 ORDER BY requested_at, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_compute
       FROM q4),
q6 AS (SELECT *, CASE WHEN action = 'missing' THEN NULL WHEN action = 'compute' THEN requested_at
                      ELSE greatest(CASE WHEN create_at <= requested_at THEN create_at END, last_compute) END AS report_at
       FROM q5)
SELECT request_id, topic, action, report_at, coalesce(action = 'reuse' AND last_up > report_at, false) AS stale
FROM q6
