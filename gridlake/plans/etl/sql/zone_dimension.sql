SELECT zone, zoneName FROM (${listed_names})
QUALIFY row_number() OVER (PARTITION BY zone ORDER BY fetched_at DESC, response_id DESC) = 1
