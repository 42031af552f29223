SELECT * EXCLUDE (loadable) FROM ({{validate_dataset}}) WHERE rule = 'allowed_values'
