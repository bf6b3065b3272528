-- uses: parse_daily
SELECT * FROM parse_daily WHERE precip >= 1.0 AND NOT isnan(precip)
