"""Reference SQL (DuckDB) for the streaming jobs in :mod:`vigil.plans.stream_jobs`: the
final result of each stream equals a batch statement over the whole table."""

from vigil.plans.log_sql import INGEST_PREDICTIONS_SQL, IS_OBJECT_SQL, RATE_LIMIT_FLAGS_SQL

STREAM_PREDICTIONS_SQL = INGEST_PREDICTIONS_SQL

STREAM_USAGE_METER_SQL = """
SELECT client_id, count(*) AS calls, max(ts) AS last_ts FROM tracked_predictions GROUP BY client_id
"""

STREAM_DAILY_ACTIVITY_SQL = f"""
WITH c AS (
  SELECT client_id, model_name, CAST(ts AS DATE) AS day,
         CASE WHEN {IS_OBJECT_SQL.format(x='prediction')} THEN lower(prediction ->> '$.class') END AS cls
  FROM tracked_predictions)
SELECT client_id, model_name, day, count(*) AS n,
       count(*) FILTER (WHERE cls IS NOT NULL AND cls NOT IN ('denied', 'no', 'rejected', 'negative', 'low risk')) AS positive
FROM c GROUP BY client_id, model_name, day
"""

# With calls arriving in (ts, id) order, the stream flags equal the batch window chain.
STREAM_RATE_LIMIT_SQL = RATE_LIMIT_FLAGS_SQL
