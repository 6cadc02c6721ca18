SELECT object_name, n_rows FROM ${rebuild_warehouse} WHERE object_type = 'view'
