"""Jobs over a folder of landed tables: each takes (spark, data_dir) and returns a DataFrame.

`data_dir` holds one Parquet file per table, named `<table>.parquet`.
"""

TRADE_TOPIC = "market_trades"
PERSON_TOPIC = "person_profiles"
