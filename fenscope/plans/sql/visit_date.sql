SELECT row_id, visit_ts, visit_date FROM {visited}
