-- An expression: the snapshot date if it is a real date written exactly as yyyy-MM-dd, else null.
(CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND snapshot_date >= '0001'
      THEN try_cast(snapshot_date AS DATE) END)
