-- Per hour and third code, the facts of a table whose first metric reaches a floor.
SELECT partition_time, code3, count(*) AS row_count, sum(metric_1) AS total_metric_1
FROM IDENTIFIER(:source)
WHERE metric_1 >= :floor
GROUP BY partition_time, code3
