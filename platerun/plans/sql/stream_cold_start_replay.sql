SELECT * EXCLUDE (run_no) FROM run_summaries WHERE run_no = 2
UNION ALL
SELECT 'index_conflicts',
       count(*) - (SELECT count(*) FROM first_orders WHERE msg_time >= TIMESTAMP '2024-12-01'),
       NULL, NULL
FROM accepted_orders
