SELECT * FROM ${silver_my_transfers}
