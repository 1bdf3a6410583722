SELECT model_type, model_run_id, run_timestamp FROM latest
