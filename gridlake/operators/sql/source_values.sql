UNPIVOT (SELECT zone, datetime, ${sources} FROM (${located_mix}))
ON ${sources} INTO NAME source VALUE mw
