SELECT * EXCLUDE (imputed) FROM estimated_transactions
