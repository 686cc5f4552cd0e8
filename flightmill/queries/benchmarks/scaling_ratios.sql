SELECT env, tool, job,
       nullif(flights_cleaned, 0) / nullif(flights_1, 0) AS sample_to_full,
       nullif(flights_x5, 0) / nullif(flights_cleaned, 0) AS full_to_x5
FROM {{timing_matrix}}
