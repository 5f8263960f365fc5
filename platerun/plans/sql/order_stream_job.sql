SELECT * EXCLUDE (run_no) FROM run_summaries WHERE run_no = 2
