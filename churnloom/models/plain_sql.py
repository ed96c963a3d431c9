"""The class weights restated as plain DuckDB SQL, which the tests compare the job with."""

from churnloom.encoding.plain_sql import IS_TRAINING

CLASS_WEIGHTS = f"""
SELECT features_id, quit_plan, if(quit_plan = 1, 9, 1)::DOUBLE AS positive_weight,
       count(*) OVER () / (2 * count(*) OVER (PARTITION BY quit_plan)) AS balanced_weight
FROM stored_features WHERE {IS_TRAINING}
"""
