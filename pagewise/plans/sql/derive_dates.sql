-- now, today, yesterday and tomorrow relative to each request's planning time (UTC).
SELECT request_id,
       strftime(planned_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS now,
       strftime((planned_at AT TIME ZONE 'UTC')::DATE, '%Y-%m-%d') AS today,
       strftime((planned_at AT TIME ZONE 'UTC')::DATE - 1, '%Y-%m-%d') AS yesterday,
       strftime((planned_at AT TIME ZONE 'UTC')::DATE + 1, '%Y-%m-%d') AS tomorrow,
       strftime((planned_at AT TIME ZONE 'UTC')::DATE - 1, '%Y%m%d') AS yesterday_compact
FROM planned_requests
