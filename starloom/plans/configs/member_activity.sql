-- Per code of the first dimension: the run's members, and those unseen in the hours before it.
-- The limits on the run key are constants, so only the folders of those hours are read.
WITH active AS (
    SELECT dim_1.code1 AS dim_1_code1, id_1, sum(metric_1) AS total_metric_1
    FROM IDENTIFIER(:wide_table)
    GROUP BY dim_1.code1, id_1
),
recent AS (
    SELECT DISTINCT id_1 AS recent_id
    FROM IDENTIFIER(:fact_table)
    WHERE partition_time < :run_hour
        AND partition_time >= translate(left(string(timestampadd(
            HOUR, -:lookback_hours, to_timestamp_ntz(:run_hour, 'yyyyMMddHH')
        )), 13), '- ', '')
)
SELECT
    to_timestamp_ntz(:run_hour, 'yyyyMMddHH') AS run_start,
    dim_1_code1,
    count(*) AS member_count,
    count_if(recent_id IS NULL) AS new_members,
    sum(total_metric_1) AS total_metric_1
FROM active LEFT JOIN recent ON id_1 = recent_id
GROUP BY dim_1_code1
