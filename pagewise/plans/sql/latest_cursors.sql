-- Resume position per target: the last stored cursor (blank ones skipped, or clearing it in cursor and
-- OData modes), else the initial offset.
WITH c AS (SELECT DISTINCT ON (commit_id) c.*, e.offset_mode,
                  c.cursor IS NULL OR trim(c.cursor) = '' AS blank
           FROM offset_commits c LEFT JOIN api_endpoints e ON c.api_id = e.api_id),
     w AS (SELECT *, row_number() OVER (PARTITION BY target_id
                                        ORDER BY run_id DESC, page_no DESC, committed_at DESC, commit_id DESC) AS rn
           FROM c WHERE offset_mode IN ('CURSOR_PAGINATION', 'ODATA_PAGINATION') OR NOT blank)
SELECT t.target_id,
       CASE WHEN w.target_id IS NULL THEN coalesce(t.initial_offset, e.initial_offset)
            WHEN w.blank THEN NULL ELSE w.cursor END AS cursor,
       w.link_kind, w.run_id, w.page_no,
       CASE WHEN w.target_id IS NULL THEN 'initial' ELSE 'commit' END AS source
FROM fetch_targets t
LEFT JOIN api_endpoints e ON t.api_id = e.api_id
LEFT JOIN (SELECT * FROM w WHERE rn = 1) w ON t.target_id = w.target_id
