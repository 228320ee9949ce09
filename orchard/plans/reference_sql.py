"""Reference SQL for the jobs of :mod:`orchard.plans.shop`, written for DuckDB.

Each statement restates, in plain SQL over the raw tables (registered as
views under their table names), what one job returns. The tests run both and
compare results; the SQL is a second, independent statement of the rules,
not how the jobs run. Jobs whose result depends on generated ids, ordered
replays or streams have no entry here and are tested against small worked
examples and brute-force models instead.
"""

from __future__ import annotations

# Unicode white space at either end (RE2 syntax): ASCII space characters, VT, NEL and the separator categories.
_WS_ENDS = r"'^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$'"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, {_WS_ENDS}, '', 'g')"


def _whole(expr: str, minimum: int = 1) -> str:
    """Whole-number text (outer white space ignored) at least ``minimum``, as INT; else NULL."""
    s = _strip(expr)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+([.]0*)?') "
        f"AND TRY_CAST(regexp_extract({s}, '[+-]?[0-9]+') AS DECIMAL(38,0)) >= {minimum} "
        f"THEN LEAST(TRY_CAST(regexp_extract({s}, '[+-]?[0-9]+') AS DECIMAL(38,0)), 2147483647)::INT END)"
    )


def _decimal(expr: str) -> str:
    s = _strip(expr)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST({s} AS DECIMAL(38,10)) END)"


# Current cart lines: the last valid sync (a JSON array) per signed-in user, one row per element.
_CARTS = f"""
syncs AS (
  SELECT DISTINCT seq, user_id, cart_json FROM session_events
  WHERE kind = 'sync' AND user_id IS NOT NULL
),
valid_syncs AS (
  SELECT * FROM syncs WHERE json_valid(cart_json) AND json_type(cart_json) = 'ARRAY'
),
last_sync AS (
  SELECT user_id, arg_max(cart_json, seq) AS cart FROM valid_syncs GROUP BY user_id
),
elements AS (
  SELECT user_id, pos, json_extract(cart, '$[' || pos || ']') AS e
  FROM last_sync, generate_series(0, json_array_length(cart)::BIGINT - 1) AS g(pos)
),
latest AS (
  SELECT user_id, pos::INT AS pos,
         json_extract_string(e, '$.id') AS product_id,
         json_extract_string(e, '$.name') AS name,
         CASE WHEN json_type(e, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN TRY_CAST(json_extract_string(e, '$.price') AS DECIMAL(18,2)) END AS price,
         {_whole("json_extract_string(e, '$.quantity')")} AS quantity
  FROM elements
),
latest_v AS (
  SELECT *, coalesce(length(product_id) > 0, false) AND quantity IS NOT NULL AS valid FROM latest
),
lines AS (
  SELECT user_id, pos, product_id, name, price, quantity FROM latest_v WHERE valid
)"""

_TOTALS = """
totals AS (
  SELECT o.order_id, o.user_id, o.created_at,
         coalesce(sum(i.price_at_purchase * i.quantity), 0)::DECIMAL(18,2) AS total_amount
  FROM shop_orders o LEFT JOIN order_items i USING (order_id)
  GROUP BY o.order_id, o.user_id, o.created_at
)"""

_LABEL = (
    "strftime(timezone('Asia/Singapore', {c}), '%d %b %Y, %I:%M ') || "
    "lower(strftime(timezone('Asia/Singapore', {c}), '%p'))"
)

_RECONCILED = """
priced AS (SELECT user_id, pos, product_id, coalesce(name, '') AS name, price, quantity FROM lines WHERE price IS NOT NULL),
rec AS (
  SELECT l.*, p.name AS p_name, p.price AS p_price, p.stock AS p_stock,
         coalesce(p.stock > 0, false) AS kept
  FROM priced l LEFT JOIN (SELECT * FROM products WHERE is_active) p USING (product_id)
)"""

REFERENCE_SQL: dict[str, str] = {
    "active_catalogue": """
SELECT product_id, name, price, stock, row_number() OVER (ORDER BY name, product_id) AS rank
FROM products WHERE is_active""",
    "out_of_stock_products": """
SELECT product_id, name, price, stock, row_number() OVER (ORDER BY name, product_id) AS rank
FROM products WHERE is_active AND stock <= 0""",
    "stock_status": """
SELECT product_id, stock,
       CASE WHEN stock <= 0 THEN 'out' WHEN stock <= 5 THEN 'low' ELSE 'in_stock' END AS status
FROM products WHERE is_active""",
    "paginate_catalogue": """
WITH r AS (
  SELECT product_id, name, price, row_number() OVER (ORDER BY name, product_id) AS position
  FROM products WHERE is_active
),
s AS (SELECT count(*) AS n, greatest(1, ceil(count(*) / 8.0))::INT AS tp FROM r),
p AS (SELECT n, tp, least(greatest(3, 1), tp) AS pg FROM s)
SELECT r.product_id, r.name, r.price, r.position, p.pg::INT AS page, p.tp AS total_pages,
       (CASE WHEN n = 0 THEN 0 ELSE (pg - 1) * 8 + 1 END)::BIGINT AS start_item,
       least(pg * 8, n)::BIGINT AS end_item, n::BIGINT AS total_items
FROM r, p WHERE r.position BETWEEN (pg - 1) * 8 + 1 AND pg * 8""",
    "validate_product_changes": f"""
WITH v AS (
  SELECT seq, kind, {_strip("name")} AS n, {_decimal("price")} AS pv, {_whole("stock", 0)} AS sv
  FROM catalogue_changes WHERE kind IN ('create', 'update')
),
w AS (
  SELECT *, CASE WHEN n IS NULL OR n = '' THEN 'invalid_name'
                 WHEN pv IS NULL OR pv <= 0 THEN 'invalid_price'
                 WHEN sv IS NULL THEN 'invalid_stock' END AS reason
  FROM v
)
SELECT seq, kind, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN pv::DECIMAL(18,2) END AS price,
       CASE WHEN reason IS NULL THEN sv END AS stock
FROM w""",
    "deactivate_products": """
WITH d AS (
  SELECT DISTINCT c.product_id FROM catalogue_changes c JOIN users u ON u.user_id = c.user_id AND u.role = 'owner'
  WHERE c.kind = 'delete'
)
SELECT p.product_id, p.name, p.price, p.stock,
       CASE WHEN d.product_id IS NOT NULL THEN false ELSE p.is_active END AS is_active
FROM products p LEFT JOIN d USING (product_id)""",
    "update_products": f"""
WITH u AS (
  SELECT c.seq, c.product_id, c.name, {_decimal("c.price")} AS pv, {_whole("c.stock", 0)} AS sv
  FROM catalogue_changes c JOIN users w ON w.user_id = c.user_id AND w.role = 'owner'
  WHERE c.kind = 'update'
),
ok AS (SELECT * FROM u WHERE {_strip("name")} <> '' AND pv > 0 AND sv IS NOT NULL),
last AS (SELECT product_id, arg_max(name, seq) AS name, arg_max(pv, seq) AS pv, arg_max(sv, seq) AS sv FROM ok GROUP BY product_id)
SELECT p.product_id, coalesce(l.name, p.name) AS name, coalesce(l.pv::DECIMAL(18,2), p.price) AS price,
       coalesce(l.sv, p.stock) AS stock, p.is_active
FROM products p LEFT JOIN last l USING (product_id)""",
    "order_totals": """
SELECT order_id, sum(price_at_purchase * quantity)::DECIMAL(18,2) AS total_amount, count(*) AS line_count
FROM order_items GROUP BY order_id""",
    "daily_totals": f"""
WITH {_TOTALS.strip()}
SELECT DATE '2025-12-31' AS as_of, count(*) AS total_orders, coalesce(sum(total_amount), 0)::DECIMAL(18,2) AS total_sales
FROM totals
WHERE created_at >= TIMESTAMPTZ '2025-12-31 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'""",
    "daily_product_sales": """
WITH d AS (
  SELECT i.product_id, i.name, sum(i.quantity) AS quantity_sold,
         sum(i.price_at_purchase * i.quantity)::DECIMAL(18,2) AS sales
  FROM order_items i JOIN shop_orders o USING (order_id)
  WHERE o.created_at >= TIMESTAMPTZ '2025-12-31 00:00:00+00' AND o.created_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  GROUP BY i.product_id, i.name
)
SELECT *, row_number() OVER (ORDER BY name, product_id) AS rank FROM d""",
    "product_units_trend": """
WITH days AS (SELECT d::DATE AS day FROM generate_series(DATE '2025-12-25', DATE '2025-12-31', INTERVAL 1 DAY) t(d)),
u AS (
  SELECT timezone('UTC', o.created_at)::DATE AS day, i.product_id, sum(i.quantity) AS q
  FROM order_items i JOIN shop_orders o USING (order_id) GROUP BY 1, 2
)
SELECT days.day, p.product_id, p.name, coalesce(u.q, 0)::BIGINT AS quantity_ordered
FROM days CROSS JOIN (SELECT product_id, name FROM products WHERE is_active) p
LEFT JOIN u ON u.day = days.day AND u.product_id = p.product_id""",
    "revenue_trend": f"""
WITH {_TOTALS.strip()},
days AS (SELECT d::DATE AS day FROM generate_series(DATE '2025-12-25', DATE '2025-12-31', INTERVAL 1 DAY) t(d)),
s AS (SELECT timezone('Asia/Singapore', created_at)::DATE AS day, sum(total_amount) AS t FROM totals GROUP BY 1)
SELECT days.day, strftime(days.day, '%m-%d') AS label, coalesce(s.t, 0)::DECIMAL(18,2) AS total_sales,
       (days.day - DATE '2025-12-25' + 1)::INT AS rank
FROM days LEFT JOIN s USING (day)""",
    "product_sales_history": """
SELECT timezone('UTC', o.created_at)::DATE AS day, i.product_id, i.name, sum(i.quantity) AS quantity_sold,
       sum(i.price_at_purchase * i.quantity)::DECIMAL(18,2) AS sales
FROM order_items i JOIN shop_orders o USING (order_id)
GROUP BY 1, 2, 3""",
    "daily_revenue_history": f"""
WITH {_TOTALS.strip()},
t AS (SELECT timezone('Asia/Singapore', created_at)::DATE AS day, total_amount FROM totals),
b AS (SELECT min(day) AS lo, max(day) AS hi FROM t),
days AS (SELECT d::DATE AS day FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)),
s AS (SELECT day, count(*) AS orders, sum(total_amount) AS total FROM t GROUP BY day)
SELECT days.day, strftime(days.day, '%m-%d') AS label, coalesce(s.orders, 0)::BIGINT AS orders,
       coalesce(s.total, 0)::DECIMAL(18,2) AS total_sales
FROM days LEFT JOIN s USING (day)""",
    "customer_order_pages": f"""
WITH {_TOTALS.strip()},
mine AS (
  SELECT t.* FROM totals t JOIN users u ON u.user_id = t.user_id AND u.role = 'customer'
),
n AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, order_id) AS row_number,
         count(*) OVER (PARTITION BY user_id) AS cnt
  FROM mine
)
SELECT user_id, order_id, total_amount, row_number, ceil(row_number / 6.0)::INT AS page,
       greatest(1, ceil(cnt / 6.0))::INT AS total_pages
FROM n""",
    "receipt_lines": f"""
SELECT i.order_id, i.pos, upper(substr(i.order_id, 1, 8)) AS order_code,
       {_LABEL.format(c="o.created_at")} AS local_time,
       i.name, i.price_at_purchase AS unit_price, i.quantity,
       (i.price_at_purchase * i.quantity)::DECIMAL(18,2) AS subtotal,
       sum(i.price_at_purchase * i.quantity) OVER (PARTITION BY i.order_id)::DECIMAL(18,2) AS order_total
FROM order_items i JOIN shop_orders o USING (order_id)""",
    "reorder_quotes": """
WITH j AS (
  SELECT i.order_id, i.pos, i.price_at_purchase, i.quantity, p.name AS p_name, p.price AS p_price, p.stock AS p_stock,
         coalesce(p.stock > 0, false) AS kept
  FROM order_items i LEFT JOIN (SELECT * FROM products WHERE is_active) p USING (product_id)
),
l AS (
  SELECT order_id, pos, NOT kept AS removed,
         kept AND p_price <> price_at_purchase AS repriced,
         kept AND quantity > p_stock AS capped,
         CASE WHEN kept THEN p_name END AS new_name,
         CASE WHEN kept THEN p_price END AS new_price,
         CASE WHEN kept THEN least(quantity, p_stock) END AS new_quantity
  FROM j
)
SELECT *, sum(new_price * new_quantity) OVER (PARTITION BY order_id)::DECIMAL(18,2) AS quote_total FROM l""",
    "customer_messages": """
SELECT m.message_id, m.customer_id, m.question, m.reply, m.status, m.created_at, m.replied_at, o.username AS owner_name,
       row_number() OVER (PARTITION BY m.customer_id ORDER BY m.created_at DESC, m.message_id) AS rank
FROM messages m
JOIN users c ON c.user_id = m.customer_id AND c.role = 'customer'
LEFT JOIN users o ON o.user_id = m.replied_by_owner_id""",
    "owner_inbox": """
SELECT m.message_id, m.customer_id, c.username AS customer_name, m.question, m.reply, m.status, m.created_at,
       o.username AS owner_name,
       row_number() OVER (ORDER BY CASE WHEN m.status = 'pending' THEN 0 ELSE 1 END, m.created_at DESC, m.message_id) AS rank
FROM messages m
JOIN users c ON c.user_id = m.customer_id
LEFT JOIN users o ON o.user_id = m.replied_by_owner_id""",
    "screen_commands": """
WITH cmds AS (
  SELECT DISTINCT 'checkout_requests' AS source, seq, user_id, NULL AS kind FROM checkout_requests
  UNION ALL SELECT DISTINCT 'catalogue_changes', seq, user_id, kind FROM catalogue_changes
  UNION ALL SELECT DISTINCT 'message_posts', seq, user_id, kind FROM message_posts
  UNION ALL SELECT DISTINCT 'session_events', seq, user_id, kind FROM session_events WHERE kind = 'sync'
  UNION ALL SELECT DISTINCT 'assistant_calls', seq, user_id, NULL FROM assistant_calls
),
r AS (SELECT c.*, coalesce(u.role, 'guest') AS role FROM cmds c LEFT JOIN users u ON u.user_id = c.user_id),
a AS (
  SELECT source, seq, role,
         CASE source
           WHEN 'checkout_requests' THEN role IN ('guest', 'customer')
           WHEN 'catalogue_changes' THEN role = 'owner'
           WHEN 'message_posts' THEN (kind = 'question' AND role = 'customer') OR (kind = 'reply' AND role = 'owner')
           WHEN 'session_events' THEN role <> 'guest'
           WHEN 'assistant_calls' THEN role = 'customer'
         END AS allowed
  FROM r
)
SELECT source, seq, role, coalesce(allowed, false) AS allowed,
       CASE WHEN allowed THEN NULL WHEN role = 'guest' THEN 'unauthenticated' ELSE 'forbidden' END AS reason
FROM a""",
    "recent_turns": """
WITH t AS (SELECT DISTINCT conv_id, turn, role, text FROM chat_turns),
r AS (SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC) AS rn FROM t)
SELECT conv_id, turn, CASE WHEN role = 'user' THEN 'user' ELSE 'assistant' END AS role, substr(text, 1, 500) AS text
FROM r WHERE rn <= 8 AND text IS NOT NULL""",
    "flag_checkout_intent": """
SELECT DISTINCT conv_id, turn,
       coalesce(regexp_matches(lower(text), 'checkout|check out|buy|pay|purchase|place order'), false) AS needs_confirmation
FROM chat_turns WHERE role = 'user'""",
    "normalize_quantity_entries": """
WITH c AS (
  SELECT DISTINCT c.seq, c.user_id, c.product_id, c.quantity, c.confirmed, p.product_id AS pid, p.stock
  FROM cart_commands c LEFT JOIN (SELECT * FROM products WHERE is_active) p ON p.product_id = c.product_id
  WHERE c.op = 'set'
),
d AS (SELECT *, regexp_replace(coalesce(quantity, ''), '[^0-9]', '', 'g') AS digits FROM c),
q AS (SELECT *, CASE WHEN digits <> '' THEN least(TRY_CAST(digits AS DECIMAL(38,0)), stock) END AS q FROM d)
SELECT seq, user_id, product_id,
       CASE WHEN pid IS NULL THEN 'none'
            WHEN digits = '' THEN CASE WHEN confirmed THEN 'remove' ELSE 'none' END
            WHEN q <= 0 THEN 'remove' ELSE 'set' END AS action,
       CASE WHEN pid IS NOT NULL AND digits <> '' AND q > 0 THEN q::INT END AS quantity
FROM q""",
    "resolve_products_exact": f"""
WITH c AS (SELECT DISTINCT seq, product_id, product_name FROM cart_commands WHERE op = 'add'),
a AS (SELECT product_id, name FROM products WHERE is_active),
by_name AS (SELECT lower(name) AS k, arg_min(product_id, (name, product_id)) AS pid FROM a GROUP BY 1),
m AS (
  SELECT c.seq, {_strip("c.product_id")} AS tid, lower({_strip("c.product_name")}) AS mention FROM c
)
SELECT m.seq,
       CASE WHEN coalesce(length(tid), 0) > 0 THEN (SELECT a.product_id FROM a WHERE a.product_id = m.tid)
            WHEN coalesce(length(mention), 0) > 0 THEN (SELECT pid FROM by_name WHERE k = m.mention) END AS matched_id
FROM m""",
    "resolve_products_fuzzy": f"""
WITH c AS (SELECT DISTINCT seq, product_id, product_name FROM cart_commands WHERE op = 'remove'),
a AS (SELECT product_id, name, lower(name) AS lname FROM products WHERE is_active),
m AS (SELECT seq, {_strip("product_id")} AS tid, coalesce(lower({_strip("product_name")}), '') AS mention FROM c),
cand AS (
  SELECT m.seq, a.product_id, a.name,
         CASE WHEN length(m.tid) > 0 AND a.product_id = m.tid THEN 1
              WHEN lower({_strip("a.name")}) = m.mention THEN 2
              WHEN m.mention <> '' AND contains(a.lname, m.mention) THEN 3
              WHEN m.mention <> '' AND contains(m.mention, a.lname) THEN 4 END AS tier
  FROM m, a
),
best AS (SELECT seq, arg_min(product_id, (tier, name, product_id)) AS matched_id, min(tier) AS tier
         FROM cand WHERE tier IS NOT NULL GROUP BY seq)
SELECT m.seq, best.matched_id, best.tier::INT AS tier FROM m LEFT JOIN best USING (seq)""",
    "latest_carts": f"""
WITH {_CARTS.strip()}
SELECT user_id, pos, product_id, name, price, quantity, valid FROM latest_v""",
    "enrich_carts": f"""
WITH {_CARTS.strip()}
SELECT l.user_id, l.pos, l.product_id, l.quantity, coalesce(p.name, '') AS name,
       coalesce(p.price, 0)::DECIMAL(18,2) AS price
FROM lines l LEFT JOIN (SELECT * FROM products WHERE is_active) p USING (product_id)""",
    "reconcile_carts": f"""
WITH {_CARTS.strip()},{_RECONCILED},
ch AS (
  SELECT *, NOT kept OR p_name <> name OR p_price <> price OR least(quantity, p_stock) <> quantity AS line_changed FROM rec
)
SELECT user_id, pos, product_id, kept,
       CASE WHEN kept THEN p_name END AS name, CASE WHEN kept THEN p_price END AS price,
       CASE WHEN kept THEN least(quantity, p_stock) END AS quantity,
       bool_or(line_changed) OVER (PARTITION BY user_id) AS changed
FROM ch""",
    "cart_change_notices": f"""
WITH {_CARTS.strip()},{_RECONCILED},
n AS (
  SELECT user_id, pos, 1 AS o, 'removed' AS kind, name AS old, NULL::VARCHAR AS new FROM rec WHERE NOT kept
  UNION ALL SELECT user_id, pos, 2, 'renamed', name, p_name FROM rec WHERE kept AND p_name <> name
  UNION ALL SELECT user_id, pos, 3, 'repriced', price::VARCHAR, p_price::VARCHAR FROM rec WHERE kept AND p_price <> price
  UNION ALL SELECT user_id, pos, 4, 'capped', quantity::VARCHAR, p_stock::VARCHAR FROM rec WHERE kept AND quantity > p_stock
)
SELECT user_id, pos, kind, old, new, row_number() OVER (PARTITION BY user_id, pos ORDER BY o)::INT AS seqno FROM n""",
    "cart_totals": f"""
WITH {_CARTS.strip()}
SELECT user_id, count(*) AS line_count, count(price) AS priced_lines,
       coalesce(sum(price * quantity), 0)::DECIMAL(18,2) AS total
FROM lines GROUP BY user_id""",
    "cart_interest": f"""
WITH {_CARTS.strip()}
SELECT l.product_id, sum(l.quantity)::BIGINT AS quantity_in_carts
FROM lines l JOIN users u ON u.user_id = l.user_id AND u.role = 'customer'
WHERE l.user_id <> 7 GROUP BY l.product_id""",
    "cart_interest_by_viewer": f"""
WITH {_CARTS.strip()},
own AS (
  SELECT l.user_id, l.product_id, sum(l.quantity) AS own
  FROM lines l JOIN users u ON u.user_id = l.user_id AND u.role = 'customer' GROUP BY 1, 2
)
SELECT user_id, product_id, own::BIGINT AS own, (sum(own) OVER (PARTITION BY product_id) - own)::BIGINT AS others FROM own""",
    "demand_pressure": f"""
WITH {_CARTS.strip()},
others AS (
  SELECT l.product_id, sum(l.quantity) AS q
  FROM lines l JOIN users u ON u.user_id = l.user_id AND u.role = 'customer' WHERE l.user_id <> 7 GROUP BY 1
),
own AS (SELECT product_id, sum(quantity) AS q FROM lines WHERE user_id = 7 GROUP BY 1)
SELECT p.product_id, p.stock, coalesce(o.q, 0)::BIGINT AS others, coalesce(w.q, 0)::BIGINT AS own,
       p.stock > 0 AND coalesce(o.q, 0) >= p.stock AS contested, coalesce(w.q, 0) >= p.stock AS at_max
FROM products p LEFT JOIN others o USING (product_id) LEFT JOIN own w USING (product_id)
WHERE p.is_active""",
    "cart_snapshot_refresh": """
SELECT DISTINCT seq, user_id,
       CASE WHEN json_valid(cart_json) AND json_type(cart_json) = 'ARRAY' THEN 'accepted' ELSE 'rejected' END AS status
FROM session_events WHERE kind = 'sync' AND user_id IS NOT NULL""",
    "daily_sales_stream": """
WITH per_order AS (
  SELECT o.order_id, timezone('UTC', o.created_at)::DATE AS day,
         sum(i.price_at_purchase * i.quantity) AS s, sum(i.quantity) AS u
  FROM shop_orders o LEFT JOIN order_items i USING (order_id) GROUP BY 1, 2
)
SELECT day, count(*) AS total_orders, coalesce(sum(s), 0)::DECIMAL(18,2) AS total_sales, coalesce(sum(u), 0)::BIGINT AS units
FROM per_order GROUP BY day""",
    "cart_interest_stream": f"""
WITH {_CARTS.strip()}
SELECT l.product_id, sum(l.quantity)::BIGINT AS quantity_in_carts
FROM lines l JOIN users u ON u.user_id = l.user_id AND u.role = 'customer'
GROUP BY l.product_id HAVING sum(l.quantity) <> 0""",
    "bought_together": """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_items),
n AS (SELECT product_id, count(*) AS orders FROM held GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(na.orders) AS orders_a, any_value(nb.orders) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM order_items)
         / (any_value(na.orders)::DOUBLE * any_value(nb.orders)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id
GROUP BY 1, 2""",
    "customer_retention": """
WITH placed AS (
  SELECT o.order_id, o.user_id, date_trunc('month', timezone('Asia/Singapore', o.created_at))::DATE AS month
  FROM shop_orders o JOIN users u ON u.user_id = o.user_id AND u.role = 'customer'
),
won AS (SELECT user_id, min(month) AS cohort FROM placed GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM won GROUP BY 1),
months AS (
  SELECT cohort, cohort_size, unnest(generate_series(cohort, (SELECT max(month) FROM placed), INTERVAL 1 MONTH))::DATE AS month
  FROM sizes
),
sales AS (SELECT order_id, sum(price_at_purchase * quantity) AS s FROM order_items GROUP BY 1)
SELECT m.cohort, m.month, m.cohort_size, count(DISTINCT p.user_id) AS customers, count(p.order_id) AS orders,
       coalesce(sum(s.s), 0)::DECIMAL(18,2) AS total_sales
FROM months m LEFT JOIN (placed p JOIN won w ON w.user_id = p.user_id) ON w.cohort = m.cohort AND p.month = m.month
LEFT JOIN sales s ON s.order_id = p.order_id
GROUP BY 1, 2, 3""",
    "suggested_replies": r"""
WITH q AS (
  SELECT message_id, created_at, status, reply,
         list_distinct(list_transform(regexp_extract_all(question, '[\p{L}\p{M}\p{Nd}]+'), lambda x: lower(x))) AS words
  FROM messages
),
pairs AS (
  SELECT p.message_id, a.message_id AS source_id, a.reply, a.created_at,
         len(list_intersect(p.words, a.words)) AS shared, len(p.words) + len(a.words) AS both_sizes
  FROM q p JOIN q a ON p.status = 'pending' AND a.status = 'answered'
  WHERE a.reply IS NOT NULL AND regexp_matches(a.reply, '[^\s\x{0B}\x{85}\p{Z}]')
),
best AS (
  SELECT *, shared::DOUBLE / (both_sizes - shared) AS similarity FROM pairs WHERE shared > 0 AND 3 * shared >= both_sizes
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY similarity DESC, created_at DESC, source_id) = 1
)
SELECT q.message_id, b.source_id, b.reply, b.similarity FROM q LEFT JOIN best b USING (message_id) WHERE q.status = 'pending'""",
}
