-- uses: hourly_rows
SELECT hour_start, rows_streamed FROM hourly_rows
