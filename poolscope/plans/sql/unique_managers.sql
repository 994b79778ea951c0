SELECT count(DISTINCT _manager) AS unique_managers FROM fund_creations WHERE call_success
