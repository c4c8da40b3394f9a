SELECT * FROM (${located_mix}) WHERE datetime = date_trunc('hour', datetime)
