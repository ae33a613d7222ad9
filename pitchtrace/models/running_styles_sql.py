"""DuckDB SQL for the speed profiles used to cluster running styles."""

from pitchtrace.tracking.terms_sql import STEPS

SPEED_SHARES = f"""
WITH {STEPS}
SELECT match_id, trackable_object, avg((kmh < 7)::INT) AS walk_share,
       avg((kmh >= 7 AND kmh < 15)::INT) AS jog_share,
       avg((kmh >= 15 AND kmh < 20)::INT) AS run_share, avg((kmh >= 20)::INT) AS fast_share
FROM steps GROUP BY ALL HAVING count(*) >= 100
"""
