-- uses: station_line_status
-- Catalogue lines that cannot be parsed, with the reason.
SELECT line, reason FROM station_line_status WHERE reason IS NOT NULL
