SELECT * FROM {abundance_series}
