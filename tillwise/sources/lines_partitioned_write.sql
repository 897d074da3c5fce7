-- The month-partitioned folder holds every line exactly as often as the input.
SELECT * FROM sell_out_lines
