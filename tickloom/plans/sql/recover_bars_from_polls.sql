WITH elements AS (
    SELECT poll_id, symbol, polled_at, len(bars) AS n_elements,
           generate_subscripts(bars, 1) AS place, unnest(bars) AS bar
    FROM vendor_polls
), recovered AS (
    SELECT symbol,
           last(bar ORDER BY poll_id, place) AS newest,
           count(DISTINCT poll_id) AS n_polls,
           min(polled_at) AS first_seen,
           bool_or(place = n_elements) AS was_last
    FROM elements
    WHERE bar.ts IS NOT NULL AND bar.volume IS NOT NULL
      AND isfinite(bar.open) AND isfinite(bar.high) AND isfinite(bar.low) AND isfinite(bar.close)
    GROUP BY symbol, bar.ts
)
SELECT symbol, newest.*, n_polls, first_seen, was_last FROM recovered
