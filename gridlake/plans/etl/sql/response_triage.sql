SELECT response_id, signal, zone, status, outcome, history_records FROM (${triaged})
