SELECT * FROM ($column_null_rates) WHERE train_null_rate > 0 OR score_null_rate > 0
