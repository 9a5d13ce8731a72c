-- Values the fact's first metric at the first dimension's, as with quantity times price.
SELECT
    dim_1.code2 AS dim_1_code2,
    dim_3.code1 AS dim_3_code1,
    sum(_weight) AS row_count,
    sum(_weight * metric_1) AS total_weight,
    sum(_weight * metric_1 * dim_1.metric_1) AS total_value,
    try_divide(total_value, total_weight) AS weighted_rate
FROM IDENTIFIER(:wide_table)
WHERE metric_1 IS NOT NULL AND dim_1.metric_1 IS NOT NULL
GROUP BY dim_1.code2, dim_3.code1
