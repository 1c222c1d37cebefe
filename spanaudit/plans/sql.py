"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a self-contained query over the input tables registered as
views under their own names. Tests run them next to the Spark jobs and
compare the rows; they restate the rules declaratively and are not used by
the jobs themselves.
"""

# Span records decoded and classified; one row per seq.
SPAN_CLASSIFIED_CTE = r"""
recs AS (
  SELECT seq, any_value(value) AS value, any_value(arrival_ts) AT TIME ZONE 'UTC' AS arrival_ts,
         any_value(kafka_partition) AS kafka_partition, any_value(kafka_offset) AS kafka_offset
  FROM span_log GROUP BY seq
),
parsed AS (
  SELECT *, coalesce(try(json_type(value)) = 'OBJECT', false) AS is_json FROM recs
),
spans AS (
  SELECT *,
    CASE WHEN is_json THEN json_extract_string(value, '$.traceId') END AS trace_b64,
    CASE WHEN is_json THEN json_extract_string(value, '$.spanId') END AS span_id,
    CASE WHEN is_json THEN json_extract_string(value, '$.operationName') END AS operation_name,
    CASE WHEN is_json THEN json_extract_string(value, '$.duration') END AS duration_text,
    CASE WHEN is_json THEN json_extract_string(value, '$.process.serviceName') END AS service_name,
    CASE WHEN is_json THEN json_extract_string(value, '$.startTime') END AS start_text,
    CASE WHEN is_json AND json_type(value, '$.tags') = 'ARRAY' THEN
      list_transform(json_extract(value, '$.tags[*]'),
                     lambda t: {'key': json_extract_string(t, '$.key'), 'vStr': json_extract_string(t, '$.vStr')})
    END AS tags
  FROM parsed
),
decoded AS (
  SELECT *,
    CASE WHEN regexp_full_match(trace_b64, '[A-Za-z0-9+/]*={0,2}')
          AND CASE WHEN strpos(trace_b64, '=') > 0 THEN length(trace_b64) % 4 = 0
                   ELSE length(trace_b64) % 4 <> 1 END
         THEN nullif(lower(hex(try(from_base64(trace_b64 || repeat('=', (4 - length(trace_b64) % 4) % 4))))), '')
    END AS traceID,
    CASE WHEN regexp_full_match(start_text,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
         THEN date_trunc('millisecond', try_cast(start_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END AS spanTime,
    coalesce(len(list_filter(tags, lambda t: t.key IN
      ('product-name', 'source-system', 'product-id', 'stage', 'target-system'))) > 0, false) AS is_audit,
    coalesce(len(list_filter(tags, lambda t: lower(t.key) = 'stage')) > 0, false) AS has_stage,
    coalesce(len(list_filter(tags, lambda t: lower(t.key) = 'stage' AND t.vStr IS NULL)) > 0, false) AS null_stage
  FROM spans
),
classified AS (
  SELECT *,
    CASE WHEN NOT is_json THEN 'bad_json'
         WHEN NOT is_audit THEN NULL
         WHEN traceID IS NULL THEN 'bad_trace_id'
         WHEN null_stage THEN 'null_stage'
         WHEN has_stage AND spanTime IS NULL THEN 'bad_time' END AS reason
  FROM decoded
),
events AS (
  SELECT seq, traceID,
    list_filter(tags, lambda t: lower(t.key) = 'stage')[-1].vStr AS status,
    list_filter(tags, lambda t: lower(t.key) = 'product-name')[-1].vStr AS productName,
    list_filter(tags, lambda t: lower(t.key) = 'source-system')[-1].vStr AS sourceSystem,
    list_filter(tags, lambda t: lower(t.key) = 'target-system')[-1].vStr AS targetSystem,
    list_filter(tags, lambda t: lower(t.key) = 'product-id')[-1].vStr AS productId,
    spanTime,
    CASE WHEN len(list_filter(tags, lambda t: lower(t.key) = 'stage' AND lower(t.vStr) = 'start')) > 0
         THEN spanTime END AS startTimestamp,
    CASE WHEN len(list_filter(tags, lambda t: lower(t.key) = 'stage' AND lower(t.vStr) <> 'start')) > 0
         THEN spanTime END AS updateTimestamp,
    arrival_ts
  FROM classified WHERE is_audit AND reason IS NULL
)"""

# Audit records merged in arrival order (first event as base).
TRACE_AUDIT_CTE = SPAN_CLASSIFIED_CTE + r""",
tr AS (
  SELECT traceID, min(seq) AS first_seq,
    arg_max(status, seq) FILTER (WHERE status IS NOT NULL) AS status,
    arg_min(productName, seq) FILTER (WHERE productName IS NOT NULL) AS productName,
    arg_min(sourceSystem, seq) FILTER (WHERE sourceSystem IS NOT NULL) AS sourceSystem,
    arg_min(productId, seq) FILTER (WHERE productId IS NOT NULL) AS productId,
    first(targetSystem ORDER BY seq) AS targetSystem,
    first(startTimestamp ORDER BY seq) AS startTimestamp,
    max(updateTimestamp) AS updateTimestamp
  FROM events GROUP BY traceID
),
te AS (
  SELECT e.traceID, lower(e.targetSystem) AS lsys, min(e.seq) AS pos,
    first(e.targetSystem ORDER BY e.seq) AS system, last(e.status ORDER BY e.seq) AS state
  FROM events e JOIN tr ON e.traceID = tr.traceID AND e.seq <> tr.first_seq
  WHERE e.targetSystem IS NOT NULL GROUP BY 1, 2
),
ts AS (
  SELECT traceID, list({'system': system, 'state': state} ORDER BY pos) AS targetState FROM te GROUP BY 1
),
audit AS (
  SELECT tr.traceID, status, productName, sourceSystem, targetSystem,
    coalesce(ts.targetState, []::STRUCT(system VARCHAR, state VARCHAR)[]) AS targetState,
    productId, NULL::VARCHAR AS error, startTimestamp, updateTimestamp
  FROM tr LEFT JOIN ts USING (traceID)
)"""

SPAN_INGEST_SQL = "WITH " + SPAN_CLASSIFIED_CTE + """
SELECT seq, traceID, status, productName, sourceSystem, targetSystem, productId, spanTime,
       startTimestamp, updateTimestamp FROM events"""

SPAN_REJECTS_SQL = "WITH " + SPAN_CLASSIFIED_CTE + """
SELECT seq, value, reason FROM classified WHERE reason IS NOT NULL"""

TRACE_AUDIT_SQL = "WITH " + TRACE_AUDIT_CTE + """
SELECT * FROM audit"""

HIDDEN_FAILURES_SQL = "WITH " + TRACE_AUDIT_CTE + """
SELECT traceID, productId, sourceSystem,
       list_transform(list_filter(targetState, lambda e: upper(e.state) = 'ERROR'), lambda e: e.system) AS failed_targets,
       updateTimestamp
FROM audit
WHERE upper(status) = 'END' AND len(list_filter(targetState, lambda e: upper(e.state) = 'ERROR')) > 0"""

PRODUCT_DELIVERY_SUMMARY_SQL = "WITH " + TRACE_AUDIT_CTE + """,
flags AS (
  SELECT *, coalesce(len(list_filter(targetState, lambda e: upper(e.state) = 'ERROR')) > 0, false) AS has_error FROM audit
),
reached AS (
  SELECT productId, count(DISTINCT lower(e.system)) AS n
  FROM (SELECT productId, unnest(targetState) AS e FROM audit) GROUP BY productId
)
SELECT f.productId, count(*) AS messages,
       count(*) FILTER (WHERE upper(status) = 'ERROR' OR has_error) AS failed,
       count(*) FILTER (WHERE upper(status) = 'END' AND NOT has_error) AS ended,
       coalesce(any_value(r.n), 0) AS targets_reached
FROM flags f LEFT JOIN reached r ON f.productId IS NOT DISTINCT FROM r.productId
GROUP BY f.productId"""

HOT_TRACE_REPORT_SQL = "WITH " + SPAN_CLASSIFIED_CTE + """,
per AS (
  SELECT traceID, count(*) AS events, min(seq) AS first_seq, max(seq) AS last_seq,
         count(DISTINCT productId) AS products, count(DISTINCT lower(targetSystem)) AS targets
  FROM events GROUP BY traceID
)
SELECT CAST(row_number() OVER (ORDER BY events DESC, traceID) AS INTEGER) AS rank, *
FROM per ORDER BY events DESC, traceID LIMIT 10"""

ORPHAN_DELIVERIES_SQL = "WITH " + SPAN_CLASSIFIED_CTE + """,
per AS (
  SELECT traceID, count(*) AS events, min(spanTime) AS first_seen,
         arg_max(status, seq) FILTER (WHERE status IS NOT NULL) AS status
  FROM events GROUP BY traceID
  HAVING count(targetSystem) > 0 AND count(*) FILTER (WHERE lower(status) = 'start') = 0
),
sys AS (
  SELECT traceID, lower(targetSystem) AS lsys, min(seq) AS s, arg_min(targetSystem, seq) AS spelling
  FROM events WHERE targetSystem IS NOT NULL GROUP BY 1, 2
)
SELECT p.traceID, p.events, list(s.spelling ORDER BY s.s) AS targets, p.first_seen, p.status
FROM per p JOIN sys s USING (traceID)
GROUP BY p.traceID, p.events, p.first_seen, p.status"""

CONFLICTING_PRODUCT_IDS_SQL = "WITH " + SPAN_CLASSIFIED_CTE + """,
ids AS (SELECT traceID, productId, min(seq) AS s FROM events WHERE productId IS NOT NULL GROUP BY 1, 2),
per AS (SELECT traceID, list(productId ORDER BY s) AS product_ids FROM ids GROUP BY 1 HAVING count(*) >= 2),
n AS (SELECT traceID, count(*) AS events FROM events GROUP BY 1)
SELECT traceID, product_ids, product_ids[1] AS kept, events FROM per JOIN n USING (traceID)"""

UNKNOWN_TARGETS_SQL = "WITH " + SPAN_CLASSIFIED_CTE + """
SELECT lower(targetSystem) AS target_system, list_sort(list(DISTINCT targetSystem)) AS spellings,
       count(*) AS events, count(DISTINCT traceID) AS traces
FROM events
WHERE targetSystem IS NOT NULL
  AND lower(targetSystem) NOT IN (SELECT lower(target_system) FROM delivery_targets)
GROUP BY 1"""

TARGET_DELIVERY_TIMES_SQL = "WITH " + SPAN_CLASSIFIED_CTE + """,
st AS (SELECT traceID, min(startTimestamp) AS started_at FROM events GROUP BY 1),
pairs AS (
  SELECT traceID, lower(targetSystem) AS lsys, arg_min(targetSystem, seq) AS target_system, count(*) AS reports,
         min(spanTime) AS first_report, last(status ORDER BY seq) AS final_state
  FROM events WHERE targetSystem IS NOT NULL GROUP BY 1, 2
)
SELECT traceID, target_system, reports, first_report, final_state, started_at,
       (epoch_us(first_report) - epoch_us(started_at)) / 1000.0 AS delay_ms,
       (epoch_us(first_report) - epoch_us(started_at)) / 1000.0 > 5000.0 AS breached
FROM pairs JOIN st USING (traceID)"""

RETRY_RECOVERIES_SQL = "WITH " + SPAN_CLASSIFIED_CTE + """,
t AS (SELECT *, lower(targetSystem) AS lsys FROM events WHERE targetSystem IS NOT NULL),
pairs AS (
  SELECT traceID, lsys, arg_min(targetSystem, seq) AS target_system, count(*) AS attempts,
         min(seq) FILTER (WHERE upper(status) = 'ERROR') AS err_seq
  FROM t GROUP BY 1, 2
),
rec AS (
  SELECT p.traceID, p.lsys, min(t.seq) AS rec_seq
  FROM pairs p JOIN t ON t.traceID = p.traceID AND t.lsys = p.lsys AND t.seq > p.err_seq AND upper(t.status) = 'END'
  GROUP BY 1, 2
)
SELECT p.traceID, p.target_system, p.err_seq AS first_error_seq, r.rec_seq AS recovered_seq, p.attempts,
       (epoch_us(b.spanTime) - epoch_us(a.spanTime)) / 1e6 AS recovery_seconds
FROM pairs p JOIN rec r USING (traceID, lsys)
JOIN events a ON a.seq = p.err_seq JOIN events b ON b.seq = r.rec_seq"""

LATE_SPAN_REPORT_SQL = "WITH " + SPAN_CLASSIFIED_CTE + """
SELECT seq, traceID, status, targetSystem, spanTime, arrival_ts,
       (epoch_us(arrival_ts) - epoch_us(spanTime)) / 1e6 AS lateness_seconds
FROM events
WHERE spanTime IS NOT NULL AND (epoch_us(arrival_ts) - epoch_us(spanTime)) / 1e6 > 3600"""

SERVICE_SPAN_VOLUME_SQL = "WITH " + SPAN_CLASSIFIED_CTE + """
SELECT json_extract_string(value, '$.process.serviceName') AS service_name,
       date_trunc('hour', spanTime) AS hour_start, count(*) AS spans, count(*) FILTER (WHERE is_audit) AS audit_spans
FROM classified
WHERE is_json AND json_extract_string(value, '$.process.serviceName') IS NOT NULL AND spanTime IS NOT NULL
GROUP BY 1, 2"""

RESENT_SPANS_SQL = "WITH " + SPAN_CLASSIFIED_CTE + """
SELECT trace_b64, span_id, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT value) = 1 AS same_value
FROM classified
WHERE is_json AND trace_b64 IS NOT NULL AND span_id IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2"""

SERVICE_DEPENDENCIES_SQL = """
WITH spans AS (
  SELECT json_extract_string(value, '$.traceId') AS trace, json_extract_string(value, '$.spanId') AS span,
         json_extract_string(value, '$.process.serviceName') AS service,
         json_extract(value, '$.references[*]') AS refs, seq
  FROM span_log
  WHERE coalesce(try(json_type(value)) = 'OBJECT', false) AND json_type(value, '$.traceId') = 'VARCHAR'
    AND json_type(value, '$.spanId') = 'VARCHAR' AND json_type(value, '$.process.serviceName') = 'VARCHAR'
),
one AS (SELECT * FROM spans QUALIFY row_number() OVER (PARTITION BY trace, span ORDER BY seq) = 1),
links AS (
  SELECT DISTINCT trace, span, service, json_extract_string(ref, '$.traceId') AS parent_trace,
         json_extract_string(ref, '$.spanId') AS parent_span
  FROM (SELECT trace, span, service, unnest(refs) AS ref FROM one)
)
SELECT p.service AS parent_service, c.service AS child_service, count(*) AS calls, count(DISTINCT c.trace) AS traces
FROM links c JOIN one p ON p.trace = c.parent_trace AND p.span = c.parent_span
WHERE p.service <> c.service GROUP BY 1, 2"""

TARGET_OUTAGES_SQL = "WITH " + SPAN_CLASSIFIED_CTE + """,
r AS (
  SELECT lower(targetSystem) AS target_system, spanTime, seq, traceID, upper(status) = 'END' AS ended FROM events
  WHERE targetSystem IS NOT NULL AND spanTime IS NOT NULL AND upper(status) IN ('END', 'ERROR')
),
s AS (
  SELECT *, count(*) FILTER (WHERE ended) OVER w AS series, min(CASE WHEN ended THEN spanTime END) OVER later AS next_end FROM r
  WINDOW w AS (PARTITION BY target_system ORDER BY spanTime, seq),
         later AS (PARTITION BY target_system ORDER BY spanTime, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT target_system, arg_min(seq, (spanTime, seq)) AS first_seq, min(spanTime) AS started_at, min(next_end) AS ended_at,
       count(*) AS failures, count(DISTINCT traceID) AS traces
FROM s WHERE NOT ended GROUP BY target_system, series HAVING count(DISTINCT traceID) >= 2"""

TRACE_GAP_REPORT_SQL = "WITH " + SPAN_CLASSIFIED_CTE + """,
g AS (
  SELECT traceID, spanTime, lead(spanTime) OVER (PARTITION BY traceID ORDER BY spanTime) AS next FROM events
  WHERE spanTime IS NOT NULL
),
best AS (
  SELECT traceID, count(*) AS events,
         first({'s': spanTime, 'e': next} ORDER BY next - spanTime DESC NULLS LAST, spanTime) AS gap
  FROM g GROUP BY 1
)
SELECT traceID, events, CASE WHEN events > 1 THEN epoch_us(gap.e - gap.s) / 1e6 END AS longest_gap_seconds,
       CASE WHEN events > 1 THEN gap.s END AS gap_start, CASE WHEN events > 1 THEN gap.e END AS gap_end
FROM best"""

STREAM_RESUME_SQL = """
WITH resume AS (
  SELECT kafka_partition, arg_max(committed_offset, (committed_at, commit_id)) AS resume_offset
  FROM consumer_offsets WHERE group_id = 'audit-ingester' GROUP BY 1
),
recs AS (
  SELECT seq, any_value(kafka_partition) AS kafka_partition, any_value(kafka_offset) AS kafka_offset,
         any_value(value) AS value, any_value(arrival_ts) AT TIME ZONE 'UTC' AS arrival_ts
  FROM span_log GROUP BY seq
)
SELECT r.seq, r.kafka_partition, r.kafka_offset, r.value, r.arrival_ts
FROM recs r LEFT JOIN resume c USING (kafka_partition)
WHERE r.kafka_offset >= coalesce(c.resume_offset, 0)"""

CONSUMER_LAG_SQL = """
WITH latest AS (
  SELECT group_id, kafka_partition,
         arg_max(committed_offset, (committed_at, commit_id)) AS resume_offset,
         arg_max(committed_at, (committed_at, commit_id)) AT TIME ZONE 'UTC' AS last_commit_at
  FROM consumer_offsets GROUP BY 1, 2
),
recs AS (
  SELECT seq, any_value(kafka_partition) AS kafka_partition, any_value(kafka_offset) AS kafka_offset
  FROM span_log GROUP BY seq
),
ends AS (SELECT kafka_partition, max(kafka_offset) + 1 AS end_offset FROM recs GROUP BY 1)
SELECT l.group_id, l.kafka_partition, l.resume_offset, l.last_commit_at, e.end_offset,
       (SELECT count(*) FROM recs r WHERE r.kafka_partition = l.kafka_partition
                                      AND r.kafka_offset >= l.resume_offset) AS lag
FROM latest l LEFT JOIN ends e USING (kafka_partition)"""

# Audit index: current valid version per traceID.
CURRENT_DOCS_CTE = r"""
recs AS (
  SELECT kafka_partition, kafka_offset, any_value(value) AS value, any_value(emitted_at) AS emitted_at
  FROM audit_changelog GROUP BY 1, 2
),
valid AS (
  SELECT *, json_extract_string(value, '$.traceID') AS trace_id FROM recs
  WHERE coalesce(try(json_type(value)) = 'OBJECT', false) AND json_type(value, '$.traceID') = 'VARCHAR'
),
cur AS (
  SELECT trace_id, arg_max(value, (kafka_offset, emitted_at, kafka_partition)) AS value,
         max(kafka_offset) AS kafka_offset
  FROM valid GROUP BY trace_id
),
docs AS (
  SELECT trace_id AS traceID,
    json_extract_string(value, '$.status') AS status,
    json_extract_string(value, '$.productName') AS productName,
    json_extract_string(value, '$.sourceSystem') AS sourceSystem,
    json_extract_string(value, '$.targetSystem') AS targetSystem,
    list_transform(json_extract(value, '$.targetState[*]'),
      lambda e: {'system': json_extract_string(e, '$.system'), 'state': json_extract_string(e, '$.state')}) AS targetState,
    json_extract_string(value, '$.productId') AS productId,
    json_extract_string(value, '$.error') AS error,
    try_strptime(json_extract_string(value, '$.startTimestamp'), '%Y-%m-%dT%H:%M:%S.%g%z') AT TIME ZONE 'UTC' AS startTimestamp,
    try_strptime(json_extract_string(value, '$.updateTimestamp'), '%Y-%m-%dT%H:%M:%S.%g%z') AT TIME ZONE 'UTC' AS updateTimestamp
  FROM cur
)"""

AUDIT_INDEX_UPSERT_SQL = "WITH " + CURRENT_DOCS_CTE + """
SELECT trace_id AS doc_id, 'message-audit-2022-02-28' AS index_name,
       'message-audit-2022-02-28/_doc/' || trace_id AS path, value AS document, kafka_offset AS version_offset
FROM cur"""

FAILED_MESSAGES_SQL = "WITH " + CURRENT_DOCS_CTE + """
SELECT traceID, status, productId, sourceSystem,
       list_transform(list_filter(targetState, lambda e: upper(e.state) = 'ERROR'), lambda e: e.system) AS failed_targets,
       coalesce(upper(status) = 'ERROR', false) AS status_shows_failure, startTimestamp
FROM docs
WHERE len(list_filter(targetState, lambda e: upper(e.state) = 'ERROR')) > 0 OR upper(status) = 'ERROR'"""

TARGET_OUTCOMES_SQL = "WITH " + CURRENT_DOCS_CTE + """,
d AS (SELECT sourceSystem, unnest(targetState) AS e FROM docs)
SELECT sourceSystem, lower(e.system) AS target_system, count(*) AS deliveries,
       count(*) FILTER (WHERE upper(e.state) = 'END') AS ended,
       count(*) FILTER (WHERE upper(e.state) = 'ERROR') AS failed,
       count(*) FILTER (WHERE e.state IS NULL OR upper(e.state) NOT IN ('END', 'ERROR')) AS other,
       count(*) FILTER (WHERE upper(e.state) = 'ERROR') / count(*) AS error_rate
FROM d GROUP BY 1, 2"""

STATUS_HISTOGRAM_SQL = "WITH " + CURRENT_DOCS_CTE + """
SELECT time_bucket(INTERVAL 1 HOUR, startTimestamp) AS bucket_start,
       time_bucket(INTERVAL 1 HOUR, startTimestamp) + INTERVAL 1 HOUR AS bucket_end,
       status, count(*) AS messages
FROM docs WHERE startTimestamp IS NOT NULL GROUP BY 1, 2, 3"""

DELIVERY_LATENCY_SQL = "WITH " + CURRENT_DOCS_CTE + """,
v AS (
  SELECT sourceSystem, (epoch_us(updateTimestamp) - epoch_us(startTimestamp)) / 1000.0 AS latency_ms
  FROM docs WHERE startTimestamp IS NOT NULL AND updateTimestamp IS NOT NULL
)
SELECT sourceSystem, count(*) AS messages, avg(latency_ms) AS mean_ms, max(latency_ms) AS max_ms,
       quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.9) AS p90_ms,
       quantile_cont(latency_ms, 0.99) AS p99_ms
FROM v GROUP BY 1"""

AUDIT_SEARCH_SQL = "WITH " + CURRENT_DOCS_CTE + """
SELECT * FROM docs
WHERE startTimestamp >= TIMESTAMP '2024-05-08 00:00:00' AND startTimestamp < TIMESTAMP '2024-05-09 00:00:00'
  AND status = 'ERROR'"""

AUDIT_INDEX_SNAPSHOT_SQL = "WITH " + CURRENT_DOCS_CTE + """
SELECT *, CAST(startTimestamp AS DATE) AS start_date FROM docs"""

STATUS_REGRESSIONS_SQL = "WITH " + CURRENT_DOCS_CTE + """,
v AS (SELECT trace_id, kafka_offset, upper(json_extract_string(value, '$.status')) AS s FROM valid),
per AS (
  SELECT trace_id, count(*) AS versions, min(kafka_offset) FILTER (WHERE s IN ('END', 'ERROR')) AS first_done
  FROM v GROUP BY 1
),
reg AS (
  SELECT v.trace_id, min(v.kafka_offset) AS regressed_offset
  FROM v JOIN per USING (trace_id) WHERE v.s = 'START' AND v.kafka_offset > per.first_done GROUP BY 1
)
SELECT reg.trace_id AS traceID, per.versions, reg.regressed_offset, d.status AS current_status
FROM reg JOIN per USING (trace_id) JOIN docs d ON d.traceID = reg.trace_id"""

# Requests validated; one row per request_id.
REQUESTS_CTE = r"""
req AS (
  SELECT request_id, any_value(adapter_id) AS adapter_id, any_value(product_id) AS product_id,
         any_value(body) AS body, any_value(content_type) AS content_type,
         any_value(received_at) AT TIME ZONE 'UTC' AS received_at, any_value(trace_id) AS trace_id
  FROM product_requests GROUP BY request_id
),
checked AS (
  SELECT request_id, adapter_id, regexp_replace(product_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS product_id,
    body, trace_id, received_at,
    CASE WHEN coalesce(lower(trim(split_part(content_type, ';', 1))) <> 'application/json', true) THEN 'bad_content_type'
         WHEN regexp_replace(product_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') IS NULL
           OR regexp_replace(product_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') = '' THEN 'missing_product_id'
         WHEN NOT coalesce(try(json_type(body)) = 'OBJECT', false) THEN 'bad_body' END AS reason
  FROM req
),
accepted AS (
  SELECT c.*, a.topic AS adapter_topic, a.product_name, a.source_system
  FROM checked c JOIN source_adapters a USING (adapter_id) WHERE c.reason IS NULL
),
deliveries AS (
  SELECT m.request_id, t.target_id, t.target_system, lower(m.trace_id) AS traceID,
    CASE WHEN lower(json_extract_string(m.body, '$."' || t.fail_flag || '"')) = 'true' THEN 'ERROR' ELSE 'END' END AS outcome,
    coalesce(lower(json_extract_string(m.body, '$.filterOut')) = 'true', false) AS filtered,
    t.fail_flag
  FROM accepted m JOIN delivery_targets t ON t.topic = m.adapter_topic
)"""

MESSAGE_INGEST_SQL = "WITH " + REQUESTS_CTE + """
SELECT request_id, adapter_id, product_id, body, trace_id, received_at, reason IS NULL AS accepted, reason
FROM checked"""

SINK_DELIVERY_SQL = "WITH " + REQUESTS_CTE + """
SELECT request_id, target_id, target_system, traceID, outcome, outcome = 'END' AS delivered,
       CASE WHEN outcome = 'ERROR' THEN 'flag ' || fail_flag END AS reason
FROM deliveries"""

TARGET_FANOUT_SQL = "WITH " + REQUESTS_CTE + """
SELECT request_id, target_id, target_system, traceID, fail_flag FROM deliveries"""

MESSAGE_FILTER_OUT_SQL = "WITH " + REQUESTS_CTE + """
SELECT request_id, target_id, filtered, outcome FROM deliveries"""

MESSAGE_PUBLISH_SQL = "WITH " + REQUESTS_CTE + """
SELECT request_id, adapter_topic AS topic, NULL::VARCHAR AS key, body AS value, product_id FROM accepted"""

MESSAGE_VOLUME_SQL = "WITH " + REQUESTS_CTE + """
SELECT CAST(received_at AS DATE) AS day, adapter_id, count(*) AS requests,
       count(*) FILTER (WHERE reason IS NULL) AS accepted, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(DISTINCT product_id) FILTER (WHERE reason IS NULL) AS products
FROM checked GROUP BY 1, 2"""

DELIVERY_RULE_CHECK_SQL = "WITH " + REQUESTS_CTE + ", " + TRACE_AUDIT_CTE + """,
obs AS (
  SELECT traceID, lower(e.system) AS lsys, any_value(upper(e.state)) AS observed
  FROM (SELECT traceID, unnest(targetState) AS e FROM audit) GROUP BY 1, 2
)
SELECT d.request_id, d.target_id, d.traceID, d.outcome AS expected, o.observed,
       CASE WHEN o.observed IS NULL THEN 'missing' WHEN o.observed = d.outcome THEN 'match' ELSE 'mismatch' END AS finding
FROM deliveries d LEFT JOIN obs o ON o.traceID = d.traceID AND o.lsys = lower(d.target_system)"""

DELIVERY_OUTCOME_MATRIX_SQL = "WITH " + REQUESTS_CTE + ", " + TRACE_AUDIT_CTE + """,
obs AS (
  SELECT traceID, lower(e.system) AS lsys, any_value(upper(e.state)) AS observed
  FROM (SELECT traceID, unnest(targetState) AS e FROM audit) GROUP BY 1, 2
),
d AS (
  SELECT c.adapter_id, d.target_id, d.target_system, d.outcome, o.observed
  FROM deliveries d JOIN checked c USING (request_id)
  LEFT JOIN obs o ON o.traceID = d.traceID AND o.lsys = lower(d.target_system)
)
SELECT adapter_id, target_id, target_system, count(*) AS expected,
       count(*) FILTER (WHERE observed = 'END') AS ended, count(*) FILTER (WHERE observed = 'ERROR') AS failed,
       count(*) FILTER (WHERE observed IS NULL) AS missing,
       count(*) FILTER (WHERE observed IS NOT NULL AND observed <> outcome) AS mismatched
FROM d GROUP BY 1, 2, 3"""

REQUEST_RECONCILIATION_SQL = "WITH " + REQUESTS_CTE + ", " + TRACE_AUDIT_CTE + """,
r AS (SELECT lower(trace_id) AS traceID, min(request_id) AS request_id FROM checked
      WHERE reason IS NULL AND trace_id IS NOT NULL GROUP BY 1)
SELECT r.traceID, 'no_audit' AS finding, r.request_id, NULL::VARCHAR AS status
FROM r WHERE r.traceID NOT IN (SELECT traceID FROM audit)
UNION ALL
SELECT a.traceID, 'no_request', NULL, a.status
FROM audit a WHERE a.productId IS NOT NULL AND a.traceID NOT IN (SELECT traceID FROM r)"""

FAILURE_CAUSES_SQL = "WITH " + SPAN_CLASSIFIED_CTE + """,
f AS (
  SELECT lower(e.targetSystem) AS target_system, e.traceID,
         regexp_extract(list_filter(c.tags, lambda t: lower(t.key) = 'error.stack')[-1].vStr, '^[^\\r\\n]*') AS cause
  FROM events e JOIN classified c USING (seq) WHERE upper(e.status) = 'ERROR'
)
SELECT target_system, cause, count(*) AS failures, count(DISTINCT traceID) AS traces FROM f GROUP BY 1, 2"""

REDELIVERY_LIST_SQL = "WITH " + REQUESTS_CTE + ", " + SPAN_CLASSIFIED_CTE + """,
last AS (
  SELECT traceID, lower(targetSystem) AS system, arg_max(status, seq) AS status FROM events
  WHERE status IS NOT NULL AND targetSystem IS NOT NULL GROUP BY 1, 2
)
SELECT d.request_id, d.target_id, d.target_system, d.traceID,
       CASE WHEN last.status IS NULL THEN 'missing' ELSE 'failed' END AS cause, a.product_id, a.body AS value
FROM deliveries d JOIN accepted a USING (request_id)
LEFT JOIN last ON last.traceID = d.traceID AND last.system = lower(d.target_system)
WHERE d.traceID IS NOT NULL AND (last.status IS NULL OR upper(last.status) = 'ERROR')"""

TARGET_PRODUCT_STATE_SQL = "WITH " + TRACE_AUDIT_CTE + """,
sent AS (SELECT traceID, min(startTimestamp) AS sent_at FROM events GROUP BY 1),
d AS (
  SELECT e.traceID, lower(e.targetSystem) AS target_system, max(CASE WHEN upper(e.status) = 'END' THEN e.spanTime END) AS ended_at
  FROM events e WHERE e.targetSystem IS NOT NULL GROUP BY 1, 2
),
s AS (
  SELECT a.productId, d.*, sent.sent_at FROM d JOIN audit a USING (traceID) JOIN sent USING (traceID)
  WHERE a.productId IS NOT NULL AND sent.sent_at IS NOT NULL
),
p AS (
  SELECT productId, target_system, count(*) AS messages,
         first({'t': traceID, 's': sent_at} ORDER BY sent_at DESC, traceID DESC) AS newest,
         first({'t': traceID, 's': sent_at} ORDER BY ended_at DESC, sent_at DESC, traceID DESC) FILTER (WHERE ended_at IS NOT NULL) AS held
  FROM s GROUP BY 1, 2
)
SELECT productId, target_system, messages, newest.t AS newest_traceID, newest.s AS newest_sent_at,
       held.t AS held_traceID, held.s AS held_sent_at, coalesce(held.s < newest.s, true) AS stale FROM p"""

STREAM_STATUS_COUNTS_SQL = "WITH " + TRACE_AUDIT_CTE + """
SELECT status, count(*) AS traces FROM audit GROUP BY status"""

STREAM_FAILURE_ALERTS_SQL = "WITH " + SPAN_CLASSIFIED_CTE + """
SELECT traceID, min(seq) AS first_error_seq, arg_min(spanTime, seq) AS first_error_time,
       arg_min(targetSystem, seq) AS target_system, arg_min(productId, seq) AS productId
FROM events WHERE upper(status) = 'ERROR' GROUP BY traceID"""

TARGET_EVENT_RATE_SQL = "WITH " + SPAN_CLASSIFIED_CTE + """
SELECT lower(targetSystem) AS target_system, time_bucket(INTERVAL 1 MINUTE, spanTime) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, spanTime) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS events, count(*) FILTER (WHERE upper(status) = 'ERROR') AS errors
FROM events WHERE targetSystem IS NOT NULL AND spanTime IS NOT NULL GROUP BY 1, 2, 3"""

EVENT_TIME_AUDIT_SQL = "WITH " + SPAN_CLASSIFIED_CTE + """,
ev AS (SELECT * FROM events WHERE spanTime IS NOT NULL),
tr AS (
  SELECT traceID,
    arg_max(status, (spanTime, seq)) FILTER (WHERE status IS NOT NULL) AS status,
    arg_min(productName, (spanTime, seq)) FILTER (WHERE productName IS NOT NULL) AS productName,
    arg_min(sourceSystem, (spanTime, seq)) FILTER (WHERE sourceSystem IS NOT NULL) AS sourceSystem,
    arg_min(productId, (spanTime, seq)) FILTER (WHERE productId IS NOT NULL) AS productId,
    first(targetSystem ORDER BY spanTime, seq) AS targetSystem,
    min(startTimestamp) AS startTimestamp, max(updateTimestamp) AS updateTimestamp
  FROM ev GROUP BY traceID
),
te AS (
  SELECT traceID, lower(targetSystem) AS lsys, min((spanTime, seq)) AS pos,
         first(targetSystem ORDER BY spanTime, seq) AS system, last(status ORDER BY spanTime, seq) AS state
  FROM ev WHERE targetSystem IS NOT NULL GROUP BY 1, 2
),
ts AS (SELECT traceID, list({'system': system, 'state': state} ORDER BY pos) AS targetState FROM te GROUP BY 1)
SELECT tr.traceID, status, productName, sourceSystem, targetSystem,
       coalesce(ts.targetState, []::STRUCT(system VARCHAR, state VARCHAR)[]) AS targetState,
       productId, NULL::VARCHAR AS error, startTimestamp, updateTimestamp
FROM tr LEFT JOIN ts USING (traceID)"""

STREAM_DEDUP_TRACE_AUDIT_SQL = "WITH " + TRACE_AUDIT_CTE.replace(
    "  FROM classified WHERE is_audit AND reason IS NULL\n)",
    """  FROM classified WHERE is_audit AND reason IS NULL
    AND seq = (SELECT min(c2.seq) FROM classified c2
               WHERE c2.is_audit AND c2.reason IS NULL AND c2.trace_b64 = classified.trace_b64
                 AND c2.span_id IS NOT DISTINCT FROM classified.span_id
                 AND (classified.span_id IS NOT NULL OR c2.seq = classified.seq))
)""") + """
SELECT * FROM audit"""

SPAN_DECODE_SQL = "WITH " + SPAN_CLASSIFIED_CTE + """
SELECT seq, trace_b64, span_id, operation_name, service_name, start_text AS start_time_text, spanTime AS span_time,
       duration_text, tags, is_audit
FROM classified WHERE is_json"""

INGEST_METRICS_SQL = "WITH " + SPAN_CLASSIFIED_CTE + """
SELECT 'records' AS metric, (SELECT count(*) FROM span_log) AS value
UNION ALL SELECT 'distinct_records', count(*) FROM classified
UNION ALL SELECT 'bad_json', count(*) FILTER (WHERE reason = 'bad_json') FROM classified
UNION ALL SELECT 'bad_trace_id', count(*) FILTER (WHERE reason = 'bad_trace_id') FROM classified
UNION ALL SELECT 'null_stage', count(*) FILTER (WHERE reason = 'null_stage') FROM classified
UNION ALL SELECT 'bad_time', count(*) FILTER (WHERE reason = 'bad_time') FROM classified
UNION ALL SELECT 'non_audit', count(*) FILTER (WHERE is_json AND NOT is_audit) FROM classified
UNION ALL SELECT 'audit_events', count(*) FROM events
UNION ALL SELECT 'traces', count(DISTINCT traceID) FROM events"""

IN_FLIGHT_MESSAGES_SQL = "WITH " + SPAN_CLASSIFIED_CTE + """,
cutoff AS (SELECT max(arrival_ts) AS t FROM span_log),
per AS (
  SELECT traceID, min(spanTime) FILTER (WHERE lower(status) = 'start') AS started_at,
         count(*) FILTER (WHERE lower(status) = 'start') AS starts, count(targetSystem) AS targets,
         arg_min(productId, seq) FILTER (WHERE productId IS NOT NULL) AS productId,
         arg_min(sourceSystem, seq) FILTER (WHERE sourceSystem IS NOT NULL) AS sourceSystem
  FROM events GROUP BY traceID
)
SELECT traceID, productId, sourceSystem, started_at, (epoch_us(cutoff.t) - epoch_us(started_at)) / 1e6 AS age_seconds
FROM per, cutoff
WHERE starts > 0 AND targets = 0 AND (epoch_us(cutoff.t) - epoch_us(started_at)) / 1e6 >= 900"""

PENDING_DELIVERIES_SQL = "WITH " + CURRENT_DOCS_CTE + r""",
expected AS (
  SELECT a.product_name, a.source_system, lower(t.target_system) AS lsys, min(t.target_system) AS target_system
  FROM source_adapters a JOIN delivery_targets t ON t.topic = a.topic GROUP BY 1, 2, 3
)
SELECT d.traceID, e.target_system, d.sourceSystem, d.productName, d.status, d.startTimestamp
FROM docs d JOIN expected e ON e.product_name = d.productName AND e.source_system = d.sourceSystem
WHERE NOT coalesce(list_contains(list_transform(d.targetState, lambda x: lower(x.system)), e.lsys), false)
  AND coalesce(lower(d.targetSystem) <> e.lsys, true)"""

SOURCE_START_SPANS_SQL = "WITH " + REQUESTS_CTE + """
SELECT request_id, lower(trace_id) AS traceID,
       [{'key': 'product-name', 'vStr': product_name}, {'key': 'source-system', 'vStr': source_system},
        {'key': 'product-id', 'vStr': product_id}, {'key': 'stage', 'vStr': 'START'}] AS tags,
       date_trunc('millisecond', received_at) AS startTime
FROM accepted WHERE trace_id IS NOT NULL"""

AUDIT_PUBLISH_SQL = "WITH " + TRACE_AUDIT_CTE + """
SELECT traceID AS key,
       to_json({'traceID': traceID, 'status': status, 'productName': productName, 'sourceSystem': sourceSystem,
                'targetSystem': targetSystem, 'targetState': targetState, 'productId': productId, 'error': error,
                'startTimestamp': strftime(startTimestamp, '%Y-%m-%dT%H:%M:%S.%g+0000'),
                'updateTimestamp': strftime(updateTimestamp, '%Y-%m-%dT%H:%M:%S.%g+0000')})::VARCHAR AS value
FROM audit"""

AUDIT_HISTORY_SQL = "WITH " + TRACE_AUDIT_CTE + """,
prefix AS (
  SELECT r.seq AS at_seq, e.*
  FROM events r JOIN events e ON e.traceID = r.traceID AND e.seq <= r.seq
),
scal AS (
  SELECT at_seq, any_value(traceID) AS traceID,
    arg_max(status, seq) FILTER (WHERE status IS NOT NULL) AS status,
    arg_min(productName, seq) FILTER (WHERE productName IS NOT NULL) AS productName,
    arg_min(sourceSystem, seq) FILTER (WHERE sourceSystem IS NOT NULL) AS sourceSystem,
    arg_min(productId, seq) FILTER (WHERE productId IS NOT NULL) AS productId,
    first(targetSystem ORDER BY seq) AS targetSystem, first(startTimestamp ORDER BY seq) AS startTimestamp,
    max(updateTimestamp) AS updateTimestamp
  FROM prefix GROUP BY at_seq
),
ent AS (
  SELECT p.at_seq, lower(p.targetSystem) AS lsys, min(p.seq) AS pos,
         first(p.targetSystem ORDER BY p.seq) AS system, last(p.status ORDER BY p.seq) AS state
  FROM prefix p JOIN tr ON tr.traceID = p.traceID
  WHERE p.targetSystem IS NOT NULL AND p.seq <> tr.first_seq GROUP BY 1, 2
),
lists AS (SELECT at_seq, list({'system': system, 'state': state} ORDER BY pos) AS targetState FROM ent GROUP BY 1)
SELECT s.at_seq AS seq, s.traceID, s.status, s.productName, s.sourceSystem, s.targetSystem,
       coalesce(l.targetState, []::STRUCT(system VARCHAR, state VARCHAR)[]) AS targetState,
       s.productId, NULL::VARCHAR AS error, s.startTimestamp, s.updateTimestamp
FROM scal s LEFT JOIN lists l USING (at_seq)"""

# Reference SQL by query name.
BY_QUERY = {
    "span_ingest": SPAN_INGEST_SQL,
    "span_rejects": SPAN_REJECTS_SQL,
    "trace_audit": TRACE_AUDIT_SQL,
    "hidden_failures": HIDDEN_FAILURES_SQL,
    "product_delivery_summary": PRODUCT_DELIVERY_SUMMARY_SQL,
    "hot_trace_report": HOT_TRACE_REPORT_SQL,
    "orphan_deliveries": ORPHAN_DELIVERIES_SQL,
    "conflicting_product_ids": CONFLICTING_PRODUCT_IDS_SQL,
    "unknown_targets": UNKNOWN_TARGETS_SQL,
    "target_delivery_times": TARGET_DELIVERY_TIMES_SQL,
    "retry_recoveries": RETRY_RECOVERIES_SQL,
    "late_span_report": LATE_SPAN_REPORT_SQL,
    "service_span_volume": SERVICE_SPAN_VOLUME_SQL,
    "resent_spans": RESENT_SPANS_SQL,
    "stream_resume": STREAM_RESUME_SQL,
    "consumer_lag": CONSUMER_LAG_SQL,
    "failure_causes": FAILURE_CAUSES_SQL,
    "redelivery_list": REDELIVERY_LIST_SQL,
    "target_product_state": TARGET_PRODUCT_STATE_SQL,
    "service_dependencies": SERVICE_DEPENDENCIES_SQL,
    "target_outages": TARGET_OUTAGES_SQL,
    "trace_gap_report": TRACE_GAP_REPORT_SQL,
    "message_ingest": MESSAGE_INGEST_SQL,
    "sink_delivery": SINK_DELIVERY_SQL,
    "message_filter_out": MESSAGE_FILTER_OUT_SQL,
    "target_fanout": TARGET_FANOUT_SQL,
    "message_publish": MESSAGE_PUBLISH_SQL,
    "message_volume": MESSAGE_VOLUME_SQL,
    "delivery_rule_check": DELIVERY_RULE_CHECK_SQL,
    "delivery_outcome_matrix": DELIVERY_OUTCOME_MATRIX_SQL,
    "request_reconciliation": REQUEST_RECONCILIATION_SQL,
    "event_time_audit": EVENT_TIME_AUDIT_SQL,
    "span_decode": SPAN_DECODE_SQL,
    "ingest_metrics": INGEST_METRICS_SQL,
    "in_flight_messages": IN_FLIGHT_MESSAGES_SQL,
    "source_start_spans": SOURCE_START_SPANS_SQL,
    "audit_publish": AUDIT_PUBLISH_SQL,
    "audit_history": AUDIT_HISTORY_SQL,
}
