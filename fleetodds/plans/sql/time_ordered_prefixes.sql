SELECT policy_id, snapshot_date, time_rank,
       list_min([p FOR p IN [20, 40, 60, 80, 100] IF time_rank <= round(n * p / 100)])
           AS first_percent
FROM (
    SELECT *, row_number() OVER (ORDER BY snapshot_date, policy_id) AS time_rank,
           count(*) OVER () AS n
    FROM ($training_set)
    WHERE period = 'tuning'
)
