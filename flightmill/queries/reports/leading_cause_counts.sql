SELECT cause, count(*) AS airport_months FROM {{cause_ranking}} WHERE cause_rank = 1 GROUP BY cause
