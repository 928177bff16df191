-- Per extraction: highest row_index landed so far and the previous extraction's value.
WITH per AS (SELECT ingested_at, max(row_index) AS m FROM city_temps GROUP BY ingested_at),
marks AS (SELECT ingested_at, max(m) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS high_mark FROM per)
SELECT ingested_at, high_mark, lag(high_mark) OVER (ORDER BY ingested_at) AS previous_mark FROM marks
