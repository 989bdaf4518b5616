-- uses: counted_ticks
SELECT * FROM counted_ticks WHERE received_at <= ts + INTERVAL 10 MINUTE
