"""Queries over S3 upload event notifications."""

from pyspark.sql import DataFrame, SparkSession

from churnlake.operators import events
from churnlake.sources.table_folder import TableFolder


def dataset_sql(key_expr: str) -> str:
    """Return a SQL expression that extracts the dataset name from an object key."""
    trimmed = rf"regexp_replace({key_expr}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"
    return rf"regexp_replace(string_split(lower({trimmed}), '/')[-1], '\.csv$', '')"


REJECTION_REASON_SQL = """
CASE WHEN bucket_name IS NULL OR object_key IS NULL THEN 'event_shape'
     WHEN NOT ends_with(object_key, '.csv') THEN 'file_type'
     WHEN string_split(object_key, '/')[-1]
          NOT IN ('clientes_transacciones.csv', 'maestra_clientes.csv') THEN 'file_name'
END"""

EVENT_VALIDATION_SQL = f"""
parsed AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM upload_events),
verdicts AS (
    SELECT event_id, event_time, body ->> '$.Records[0].s3.bucket.name' AS bucket_name,
           body ->> '$.Records[0].s3.object.key' AS object_key,
           coalesce((body ->> '$.Records[0].s3.object.size')::BIGINT, 0) AS size_bytes,
           string_split(object_key, '/')[-1] AS file_name, {REJECTION_REASON_SQL} AS reason
    FROM parsed
)"""


def dispatch_upload_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's validation result and, if accepted, its load job arguments."""
    return events.dispatch_events(TableFolder(spark, folder).raw("upload_events"))


DISPATCHED_EVENTS_SQL = f"""
WITH {EVENT_VALIDATION_SQL}
SELECT event_id, 200 AS status_code, reason, file_name, size_bytes,
       's3://' || bucket_name || '/' || object_key AS input_uri,
       'raw/data/' || replace(file_name, '.csv', '/') AS output_path,
       event_time::DATE AS fecha_rutina
FROM verdicts WHERE reason IS NULL
UNION ALL
SELECT event_id, 400, reason, NULL, NULL, NULL, NULL, NULL FROM verdicts WHERE reason IS NOT NULL
"""


def upload_record_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List every file in the events and whether it can be loaded automatically or only manually."""
    return events.record_manifest(TableFolder(spark, folder).raw("upload_events"))


RECORD_MANIFEST_SQL = f"""
WITH {EVENT_VALIDATION_SQL},
listed AS (SELECT DISTINCT event_id, json_extract(body, '$.Records[*]') AS records FROM parsed),
records AS (
    SELECT event_id, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record
    FROM listed
)
SELECT event_id, record_no, record ->> '$.s3.bucket.name' AS bucket_name,
       record ->> '$.s3.object.key' AS object_key,
       coalesce((record ->> '$.s3.object.size')::BIGINT, 0) AS size_bytes,
       {dataset_sql("object_key")} AS dataset,
       coalesce(dataset IN ('clientes_transacciones', 'maestra_clientes'), false) AS loadable,
       {REJECTION_REASON_SQL} IS NULL AS accepted
FROM records
"""


def upload_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify uploads as loaded, replaced, empty or unrecognised, and flag those with an event."""
    read_raw = TableFolder(spark, folder).raw
    uploads = read_raw("landing_files")
    lines = read_raw("landing_lines")
    return events.upload_outcomes(uploads, lines, read_raw("upload_events"))


UPLOAD_OUTCOMES_SQL = f"""
WITH {EVENT_VALIDATION_SQL},
notices AS (
    SELECT last(upload_id ORDER BY uploaded_at, upload_id) AS upload_id
    FROM verdicts JOIN landing_files USING (bucket_name, object_key)
    WHERE reason IS NULL AND uploaded_at <= event_time GROUP BY event_id
),
described AS (
    SELECT *, {dataset_sql("object_key")} AS name, uploaded_at::DATE AS fecha_rutina,
           if(name IN ('clientes_transacciones', 'maestra_clientes'), name, NULL) AS dataset,
           (SELECT count(*) FROM landing_lines WHERE upload_id = landing_files.upload_id
                AND line_no <> 1 AND trim(line_text, ' ') <> '') AS n_rows
    FROM landing_files
),
winners AS (
    SELECT dataset, fecha_rutina, last(upload_id ORDER BY uploaded_at, upload_id) AS loaded_upload
    FROM described WHERE n_rows > 0 GROUP BY dataset, fecha_rutina
)
SELECT upload_id, object_key, dataset, fecha_rutina, n_rows,
       CASE WHEN dataset IS NULL THEN 'unrecognised' WHEN n_rows = 0 THEN 'empty'
            WHEN upload_id = loaded_upload THEN 'loaded' ELSE 'replaced' END AS outcome,
       loaded_upload, upload_id IN (SELECT upload_id FROM notices) AS announced
FROM described LEFT JOIN winners USING (dataset, fecha_rutina)
"""
