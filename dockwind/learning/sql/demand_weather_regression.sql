-- uses: demand_hours
WITH moments AS (
    SELECT city, count(*) AS hour_count, avg(demand) AS y, avg(w) AS mean_w, avg(t) AS mean_t,
           var_pop(w) AS ww, var_pop(t) AS tt, covar_pop(w, t) AS wt,
           covar_pop(w, demand) AS wy, covar_pop(t, demand) AS ty,
           count(*) >= 30 AND max(w) - min(w) >= 0.001 AND max(t) - min(t) >= 0.001
               AND abs(corr(w, t)) <= 0.999 AS solvable
    FROM (SELECT city, demand, wet::INT AS w, temperature AS t FROM demand_hours)
    WHERE t IS NOT NULL AND w IS NOT NULL
    GROUP BY city
)
SELECT city, hour_count, y - wet_effect * mean_w - temp_effect * mean_t AS intercept,
       wet_effect, temp_effect
FROM (SELECT *, CASE WHEN solvable THEN (wy - wt * ty / tt) / (ww - wt * wt / tt) END AS wet_effect,
             (ty - wet_effect * wt) / tt AS temp_effect
      FROM moments)
