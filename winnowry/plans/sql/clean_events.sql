SELECT * EXCLUDE (complete) FROM {{candidate_facts}} WHERE complete
