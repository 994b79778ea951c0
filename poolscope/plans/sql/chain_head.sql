SELECT max(block_number) AS block_number FROM event_logs
