WITH estimates AS (
    SELECT * FROM (${mix_fetches})
    WHERE isEstimated
    QUALIFY row_number() OVER (PARTITION BY zone, datetime ORDER BY ingestion_timestamp) = 1
),
actuals AS (SELECT * FROM (${located_mix}) WHERE isEstimated IS NOT TRUE),
errors AS (
    SELECT zone, e.estimationMethod, source, e.mw - a.mw AS error
    FROM (UNPIVOT estimates ON ${sources} INTO NAME source VALUE mw) AS e
    JOIN (UNPIVOT actuals ON ${sources} INTO NAME source VALUE mw) AS a
        USING (zone, datetime, source)
)
SELECT zone, estimationMethod, source, count(*) AS pairs, avg(error) AS bias_mw,
    avg(abs(error)) AS mae_mw, sqrt(avg(error * error)) AS rmse_mw
FROM errors
GROUP BY ALL
