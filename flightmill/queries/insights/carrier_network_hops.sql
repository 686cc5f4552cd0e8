WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT op_unique_carrier AS carrier, origin, dest
    FROM flights_clean
    WHERE cancelled = 0 AND op_unique_carrier IS NOT NULL
), reached(carrier, origin, dest, legs) USING KEY (carrier, origin, dest) AS (
    SELECT *, 1 FROM links
    UNION
    SELECT DISTINCT r.carrier, r.origin, l.dest, r.legs + 1
    FROM reached r
    JOIN links l ON l.carrier = r.carrier AND l.origin = r.dest
    ANTI JOIN recurring.reached known
        ON known.carrier = r.carrier AND known.origin = r.origin AND known.dest = l.dest
)
SELECT * FROM reached WHERE origin <> dest
