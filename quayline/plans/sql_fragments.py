"""DuckDB SQL for the cleaning chain, shared by the reference queries of each job.

These statements state what the Spark jobs compute in plain SQL over the source
tables (registered as views under their table names). The test-suite runs them in
DuckDB and compares the results with the jobs' output.
"""

# Common table expressions from broker records to silver: decode the JSON envelope,
# keep one survivor per event_id, name the first failed rule, type the payload.
CLEANING_CTES = r"""
bronze AS (
  SELECT
    j ->> 'event_id' AS event_id,
    j ->> 'tenant_id' AS tenant_id,
    j ->> 'event_type' AS event_type,
    j ->> 'entity_id' AS entity_id,
    CASE WHEN json_type(j -> 'payload') = 'OBJECT' THEN j -> 'payload' END AS payload,
    CASE WHEN regexp_full_match(j ->> 'event_time',
              '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
         THEN timezone('UTC', try_cast(j ->> 'event_time' AS TIMESTAMPTZ)) END AS event_time,
    "timestamp" AS broker_time
  FROM (SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                       THEN decode(value)::JSON END AS j FROM erp_messages)
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY event_id) AS copies, row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_time ASC NULLS LAST, tenant_id ASC NULLS LAST, event_type ASC NULLS LAST,
             entity_id ASC NULLS LAST,
             list_sort(list_transform(json_keys(payload),
                       lambda k: {'k': k, 'n': (payload ->> k) IS NULL, 'v': payload ->> k})) ASC NULLS LAST
  ) AS survivor_rank
  FROM bronze
),
deduped AS (SELECT * EXCLUDE (survivor_rank) FROM ranked WHERE survivor_rank = 1),
validated AS (
  SELECT *, CASE
    WHEN event_type IS NULL OR event_type NOT IN ('purchase_order_created', 'shipment_delayed',
         'inventory_low_stock', 'supplier_price_change') THEN 'unknown_event_type'
    WHEN tenant_id IS NULL THEN 'missing_tenant_id'
    WHEN entity_id IS NULL THEN 'missing_entity_id'
    WHEN event_time IS NULL THEN 'missing_event_time'
  END AS validation_error
  FROM deduped
),
silver AS (
  SELECT event_id, tenant_id, event_type, entity_id, payload, event_time,
    try_cast(trim(payload ->> 'amount_usd') AS DECIMAL(12, 2)) AS amount_usd,
    coalesce(try_cast(regexp_extract(trim(payload ->> 'delay_days'), '^([+-]?\d+)(\.\d*)?$', 1) AS INTEGER),
             try_cast(trunc(try_cast(trim(payload ->> 'delay_days') AS DECIMAL(38, 28))) AS INTEGER)) AS delay_days,
    coalesce(try_cast(regexp_extract(trim(payload ->> 'quantity_remaining'), '^([+-]?\d+)(\.\d*)?$', 1) AS INTEGER),
             try_cast(trunc(try_cast(trim(payload ->> 'quantity_remaining') AS DECIMAL(38, 28))) AS INTEGER)) AS quantity_remaining,
    payload ->> 'supplier' AS supplier,
    payload ->> 'po_entity_id' AS po_entity_id
  FROM validated WHERE validation_error IS NULL
),
purchase_orders AS (
  SELECT tenant_id, entity_id AS po_entity_id, supplier, amount_usd, CAST(event_time AS DATE) AS order_date
  FROM silver WHERE event_type = 'purchase_order_created'
),
shipment_delays AS (
  SELECT tenant_id, po_entity_id, supplier, delay_days, CAST(event_time AS DATE) AS event_date
  FROM silver WHERE event_type = 'shipment_delayed'
),
order_level AS (
  SELECT o.tenant_id, o.po_entity_id, o.supplier, o.amount_usd, o.order_date,
         CAST(d.delay_days IS NOT NULL AS INTEGER) AS was_delayed,
         CAST(coalesce(d.delay_days, 0) AS INTEGER) AS delay_days
  FROM purchase_orders o LEFT JOIN shipment_delays d ON o.po_entity_id = d.po_entity_id
),
daily_tenant_summary AS (
  SELECT tenant_id, CAST(event_time AS DATE) AS event_date, event_type,
         count(*) AS event_count,
         CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(22, 2)) AS total_amount_usd,
         CAST(coalesce(sum(delay_days), 0) AS BIGINT) AS total_delay_days,
         avg(quantity_remaining)::DOUBLE AS avg_quantity_remaining
  FROM silver GROUP BY ALL
),
daily_supplier_delay AS (
  SELECT tenant_id, CAST(event_time AS DATE) AS event_date, supplier,
         count(*) AS delay_event_count,
         CAST(coalesce(sum(delay_days), 0) AS BIGINT) AS supplier_delay_days
  FROM silver WHERE event_type = 'shipment_delayed' AND supplier IS NOT NULL GROUP BY ALL
)
"""


def with_cleaning(select: str) -> str:
    """A full statement: the cleaning chain followed by ``select``."""
    return "WITH " + CLEANING_CTES + select


def tree_walk_ctes(rows: str, score: str, amount: str) -> str:
    """CTEs that score the latest registered version on ``rows`` (a CTE with a
    ``rid`` row key) and compute each tree's conditional values.

    ``subset_values`` has one row per (rid, s) with ``v`` = sum over trees of the
    output when only the features of subset s are observed: s = 0 none, 1 the
    supplier score, 2 the amount, 3 both. Every reachable path is walked; at a
    split on an unobserved feature both branches are followed, weighted by their
    share of the training rows (cover). A missing child or null leaf adds nothing,
    a null threshold or unknown feature sends the row right.
    """
    return f"""
latest_version AS (SELECT max(model_version) AS v FROM model_versions),
version_row AS (SELECT * FROM model_versions WHERE model_version = (SELECT v FROM latest_version)),
tree_nodes AS (SELECT DISTINCT * FROM model_nodes WHERE model_version = (SELECT v FROM latest_version)),
branches AS (
  SELECT p.tree_id, p.node_id, 'L' AS side, p.left_child AS child, coalesce(l.cover, 0) AS child_cover,
         coalesce(l.cover, 0) + coalesce(r.cover, 0) AS pair_cover
  FROM tree_nodes p
  LEFT JOIN tree_nodes l ON l.tree_id = p.tree_id AND l.node_id = p.left_child
  LEFT JOIN tree_nodes r ON r.tree_id = p.tree_id AND r.node_id = p.right_child
  WHERE p.feature IS NOT NULL
  UNION ALL
  SELECT p.tree_id, p.node_id, 'R', p.right_child, coalesce(r.cover, 0),
         coalesce(l.cover, 0) + coalesce(r.cover, 0)
  FROM tree_nodes p
  LEFT JOIN tree_nodes l ON l.tree_id = p.tree_id AND l.node_id = p.left_child
  LEFT JOIN tree_nodes r ON r.tree_id = p.tree_id AND r.node_id = p.right_child
  WHERE p.feature IS NOT NULL
),
observed_sets AS (SELECT * FROM (VALUES (0, false, false), (1, true, false), (2, false, true), (3, true, true)) t(s, score_seen, amount_seen)),
walk_paths AS (
  SELECT r.rid, o.s, o.score_seen, o.amount_seen, t.tree_id, 0 AS node_id, 1.0::DOUBLE AS w
  FROM {rows} r, observed_sets o, (SELECT DISTINCT tree_id FROM tree_nodes) t
  UNION ALL
  SELECT w.rid, w.s, w.score_seen, w.amount_seen, w.tree_id, b.child,
         CASE WHEN followed THEN w.w ELSE w.w * CASE WHEN b.pair_cover > 0 THEN b.child_cover / b.pair_cover ELSE 0.5 END END
  FROM (
    SELECT w.*, nd.feature, nd.threshold,
           (nd.feature = 'supplier_risk_score' AND w.score_seen) OR (nd.feature = 'amount_usd' AND w.amount_seen)
             OR nd.feature NOT IN ('supplier_risk_score', 'amount_usd') AS followed,
           CASE WHEN (CASE nd.feature WHEN 'supplier_risk_score' THEN r.{score} WHEN 'amount_usd' THEN r.{amount} END)
                     <= nd.threshold THEN 'L' ELSE 'R' END AS taken
    FROM walk_paths w
    JOIN tree_nodes nd ON nd.tree_id = w.tree_id AND nd.node_id = w.node_id
    JOIN {rows} r ON r.rid = w.rid
    WHERE nd.feature IS NOT NULL
  ) w
  JOIN branches b ON b.tree_id = w.tree_id AND b.node_id = w.node_id
  WHERE NOT w.followed OR b.side = w.taken
),
subset_values AS (
  SELECT r.rid, o.s,
         coalesce(list_sum(list(p.w * nd.leaf_value ORDER BY p.tree_id, p.node_id)
                           FILTER (WHERE nd.leaf_value IS NOT NULL)), 0) AS v
  FROM {rows} r CROSS JOIN observed_sets o
  LEFT JOIN walk_paths p ON p.rid = r.rid AND p.s = o.s
  LEFT JOIN tree_nodes nd ON nd.tree_id = p.tree_id AND nd.node_id = p.node_id AND nd.feature IS NULL
  GROUP BY r.rid, o.s
),
attributions AS (
  SELECT rid,
         max(v) FILTER (WHERE s = 0) AS v0, max(v) FILTER (WHERE s = 1) AS v_score,
         max(v) FILTER (WHERE s = 2) AS v_amount, max(v) FILTER (WHERE s = 3) AS v_both
  FROM subset_values GROUP BY rid
)
"""
