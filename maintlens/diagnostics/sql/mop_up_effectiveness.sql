SELECT server, run_label, count(*) FILTER (is_mop_up) AS mop_up_updates,
       count(*) FILTER (NOT is_mop_up) AS priority_updates,
       coalesce(sum(u.duration_ms) FILTER (is_mop_up), 0)::BIGINT AS mop_up_ms,
       count(*) FILTER (is_mop_up AND try_cast(field['PageCount'] AS BIGINT) IS NULL) AS missing_page_count,
       time_limit * 1000 - r.duration_ms AS unused_ms,
       mop_up_updates > 0 AND priority_updates = 0 AS priority_pass_empty,
       coalesce(mop_up_updates = 0 AND stop_reason = 'COMPLETED' AND unused_ms >= 60000, false) AS ineffective
FROM runs r LEFT JOIN updates u USING (server, run_label)
WHERE NOT is_killed AND setting['MopUpPass'] = 'Y'
GROUP BY server, run_label, time_limit, r.duration_ms, stop_reason
