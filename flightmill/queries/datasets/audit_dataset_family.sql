WITH counts AS (
    SELECT dataset, line, count(*) AS n
    FROM {{headed_lines}}
    WHERE line NOT IN ('', header)
    GROUP BY ALL
), named AS (
    SELECT DISTINCT dataset,
           try_cast(regexp_extract(dataset, '^flights_([0-9]+)$', 1) AS BIGINT) AS share,
           try_cast(regexp_extract(dataset, '^flights_x([0-9]+)$', 1) AS BIGINT) AS factor
    FROM dataset_lines
), family AS (
    SELECT dataset, factor,
           coalesce((SELECT o.dataset FROM named o WHERE o.share > m.share
                     ORDER BY o.share, o.dataset LIMIT 1), 'flights_cleaned') AS parent
    FROM named m
    WHERE share IS NOT NULL OR factor IS NOT NULL
), held AS (
    SELECT f.dataset, sum(own.n) AS row_count,
           sum(greatest(own.n - coalesce(f.factor, 1) * coalesce(p.n, 0), 0)) AS extra
    FROM family f
    JOIN counts own ON own.dataset = f.dataset
    LEFT JOIN counts p ON p.dataset = f.parent AND p.line = own.line
    GROUP BY f.dataset
), lacking AS (
    SELECT f.dataset, sum(greatest(f.factor * p.n - coalesce(own.n, 0), 0)) AS missing
    FROM family f
    JOIN counts p ON p.dataset = f.parent AND f.factor IS NOT NULL
    LEFT JOIN counts own ON own.dataset = f.dataset AND own.line = p.line
    GROUP BY f.dataset
)
SELECT dataset, parent, coalesce(held.row_count, 0)::BIGINT AS row_count,
       coalesce(extra, 0)::BIGINT AS extra_lines, coalesce(missing, 0)::BIGINT AS missing_lines,
       extra_lines = 0 AND missing_lines = 0 AS passed
FROM family LEFT JOIN held USING (dataset) LEFT JOIN lacking USING (dataset)
