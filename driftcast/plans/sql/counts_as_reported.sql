SELECT r.request_id, r.series_id, r.requested_at,
       max(p.ts) FILTER (WHERE p.updated <= r.requested_at) AS known_ts,
       arg_max(p.value, struct_pack(t := p.ts, v := p.value)) FILTER (WHERE p.updated <= r.requested_at) AS known_value,
       max(p.ts) AS final_ts,
       arg_max(p.value, struct_pack(t := p.ts, v := p.value)) AS final_value
FROM report_requests r
LEFT JOIN count_polls p ON p.series_id = r.series_id AND p.value IS NOT NULL AND p.ts <= r.requested_at
GROUP BY r.request_id, r.series_id, r.requested_at
