SELECT * FROM ${silver_my_transfers} ORDER BY gameweek DESC NULLS LAST
