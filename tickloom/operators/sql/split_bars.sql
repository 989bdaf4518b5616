-- uses: labelled_bars
SELECT *, if(position > n - ceil(n / 5), 'test', 'train') AS subset
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY symbol ORDER BY ts, bar_id) AS position,
           count(*) OVER (PARTITION BY symbol) AS n
    FROM labelled_bars
)
