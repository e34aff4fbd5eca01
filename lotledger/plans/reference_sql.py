"""Reference SQL for the named queries, written for DuckDB over the input tables.

Each constant is a standalone query over views named like the input tables
(``ledger_entries``, ``saved_prices``, ``trade_ticks``, ``ohlc_bars``,
``pair_map``, ``bar_sources``). They restate what each query returns with
different methods from the Spark code where possible: first-in-first-out
matching as a range join of consumption intervals instead of a sorted sweep,
and as-of pricing with ``ASOF JOIN`` instead of carried window values. Tests
run both and compare. Queries whose results are approximate, or that only
describe written files, have no reference SQL.
"""

# Ledger rule: exact repeats once, null amount or fee out, side by sign.
_LEDGER = """
lr AS (SELECT DISTINCT * FROM ledger_entries),
usable AS (
  SELECT account_id, txid, refid, time, type, asset, amount, fee,
         CASE WHEN amount < 0 THEN 'sell' ELSE 'buy' END AS operation
  FROM lr WHERE amount IS NOT NULL AND fee IS NOT NULL),
settled AS (
  SELECT account_id, txid, refid, time, asset, amount, fee, operation
  FROM usable WHERE txid IS NOT NULL)"""

# Transactions: one buy leg with at most one sell leg per (account_id, refid).
_PAIRING = """
leg_counts AS (
  SELECT account_id, refid,
         count(*) FILTER (WHERE operation = 'buy') AS nb,
         count(*) FILTER (WHERE operation = 'sell') AS ns
  FROM settled GROUP BY account_id, refid),
tx0 AS (
  SELECT b.account_id, b.refid, b.time, b.asset AS asset_buy, b.amount AS amount_buy,
         s.asset AS asset_sell, s.amount AS amount_sell, b.fee AS fee_buy, s.fee AS fee_sell,
         s.time AS sell_time
  FROM settled b
  JOIN leg_counts c ON c.account_id = b.account_id AND c.refid = b.refid
  LEFT JOIN settled s ON s.account_id = b.account_id AND s.refid = b.refid AND s.operation = 'sell'
  WHERE b.operation = 'buy' AND c.nb = 1 AND c.ns <= 1),
fees AS (
  SELECT *,
    CASE WHEN fee_sell > 0 THEN asset_sell ELSE asset_buy END AS fee_on,
    CASE WHEN fee_sell > 0 THEN fee_sell ELSE fee_buy END AS fee,
    CASE WHEN fee_sell > 0 THEN
           CASE WHEN CAST(fee_sell + amount_sell AS DOUBLE) = 0 THEN NULL
                ELSE 100.0 * CAST(-fee_sell AS DOUBLE) / CAST(fee_sell + amount_sell AS DOUBLE) END
         ELSE
           CASE WHEN CAST(fee_buy + amount_buy AS DOUBLE) = 0 THEN NULL
                ELSE 100.0 * CAST(fee_buy AS DOUBLE) / CAST(fee_buy + amount_buy AS DOUBLE) END
    END AS fee_pct
  FROM tx0),
tx AS (
  SELECT account_id, refid, time, asset_buy, amount_buy, asset_sell, amount_sell, fee_on, fee, fee_pct
  FROM fees)"""
_TX = _LEDGER + "," + _PAIRING

# First in, first out: consumption intervals on the cumulative lot axis, then a range join.
_MATCHING = """
ev AS (
  SELECT account_id, asset_buy AS asset, time, 1 AS kind, refid, amount_buy AS qty
  FROM tx WHERE amount_buy > 0
  UNION ALL
  SELECT account_id, asset_sell AS asset, time, 0 AS kind, refid, -amount_sell AS qty
  FROM tx WHERE asset_sell IS NOT NULL),
run AS (
  SELECT *,
    sum(CASE WHEN kind = 1 THEN qty ELSE 0 END) OVER w AS supplied,
    sum(CASE WHEN kind = 0 THEN qty ELSE 0 END) OVER w AS demanded
  FROM ev
  WINDOW w AS (PARTITION BY account_id, asset ORDER BY time, kind, refid
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
run2 AS (
  SELECT *, min(supplied - demanded) OVER w AS low
  FROM run
  WINDOW w AS (PARTITION BY account_id, asset ORDER BY time, kind, refid
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
sale_end AS (
  SELECT account_id, asset, refid, time, qty, demanded + least(0, low) AS c_end
  FROM run2 WHERE kind = 0),
sale_iv AS (
  SELECT *, coalesce(lag(c_end) OVER (PARTITION BY account_id, asset ORDER BY time, refid), 0) AS c_start
  FROM sale_end),
lot_iv AS (
  SELECT account_id, asset, refid, time, supplied - qty AS b_start, supplied AS b_end
  FROM run2 WHERE kind = 1),
alloc AS (
  SELECT s.account_id, s.asset, s.refid, l.refid AS refid_foundings,
         CAST(least(l.b_end, s.c_end) - greatest(l.b_start, s.c_start) AS DECIMAL(28,10)) AS quantity,
         s.time, l.time AS time_founding
  FROM sale_iv s JOIN lot_iv l
    ON l.account_id = s.account_id AND l.asset = s.asset
   AND l.b_start < s.c_end AND l.b_end > s.c_start
  WHERE s.c_end > s.c_start),
inv AS (
  SELECT tx.*, a.refid_foundings, a.quantity, a.time_founding,
         -100.0 * CAST(a.quantity AS DOUBLE) / CAST(tx.amount_sell AS DOUBLE) AS quantity_pct
  FROM tx LEFT JOIN alloc a ON a.account_id = tx.account_id AND a.refid = tx.refid)"""
_FIFO = _TX + "," + _MATCHING


def _distinct_prices(source: str) -> str:
    """One price per (asset, exact time) of a price table, conflicting keys out."""
    return f"""
dp AS (
  SELECT asset, time, min(price) AS price FROM {source}
  GROUP BY asset, time HAVING min(price) = max(price))"""


_PRICES = _distinct_prices("saved_prices")

_VALUATION = """
pt AS (
  SELECT tx.*, pb.price AS price_buy, ps.price AS price_sell, pf.price AS fee_price
  FROM tx
  LEFT JOIN dp pb ON pb.asset = tx.asset_buy AND pb.time = tx.time
  LEFT JOIN dp ps ON ps.asset = tx.asset_sell AND ps.time = tx.time
  LEFT JOIN dp pf ON pf.asset = tx.fee_on AND pf.time = tx.time),
rep0 AS (
  SELECT inv.account_id, inv.refid, inv.time, inv.asset_buy, inv.amount_buy, inv.asset_sell,
         inv.amount_sell, inv.refid_foundings, inv.quantity, inv.time_founding, inv.quantity_pct,
         pt.price_buy, pt.fee_price AS fee_price_buy, inv.fee AS fee_buy,
         lp.price_buy AS price_sell, lp.fee_price AS fee_price_sell, lp.fee AS fee_sell,
         CAST(inv.amount_buy AS DOUBLE) * pt.price_buy AS buy_cost,
         CAST(inv.fee AS DOUBLE) * pt.fee_price AS buy_fee_cost,
         CAST(inv.quantity AS DOUBLE) * lp.price_buy AS sell_cost,
         (inv.quantity_pct / 100.0) * CAST(lp.fee AS DOUBLE) * lp.fee_price AS sell_fee_cost,
         (CAST(inv.quantity AS DOUBLE) / CAST(lp.amount_buy AS DOUBLE)) * CAST(lp.fee AS DOUBLE) * lp.fee_price
           AS lot_fee_share
  FROM inv
  JOIN pt ON pt.account_id = inv.account_id AND pt.refid = inv.refid
  LEFT JOIN pt lp ON lp.account_id = inv.account_id AND lp.refid = inv.refid_foundings),
report AS (
  SELECT *,
    CASE WHEN buy_cost IS NULL OR buy_fee_cost IS NULL THEN NULL
         ELSE coalesce(sum(sell_cost) OVER s, 0) END AS sell_cost_agg,
    CASE WHEN buy_cost IS NULL OR buy_fee_cost IS NULL THEN NULL
         ELSE coalesce(sum(sell_fee_cost) OVER s, 0) END AS sell_fee_cost_agg,
    CASE WHEN buy_cost IS NULL OR buy_fee_cost IS NULL THEN NULL
         ELSE coalesce(sum(lot_fee_share) OVER s, 0) END AS lot_fee_share_agg
  FROM rep0 WINDOW s AS (PARTITION BY account_id, refid)),
decl AS (SELECT * FROM report WHERE asset_sell IS NOT NULL AND asset_sell <> 'ZEUR'),
sales AS (
  SELECT account_id, refid, any_value(asset_sell) AS asset_sell, any_value(asset_buy) AS asset_buy,
         any_value(amount_sell) AS amount_sell, any_value(amount_buy) AS amount_buy,
         max(time) AS time, min(time_founding) AS first_lot_time,
         max(buy_cost) AS buy_cost, max(buy_fee_cost) AS buy_fee_cost,
         max(sell_cost_agg) AS sell_cost_agg, max(sell_fee_cost_agg) AS sell_fee_cost_agg,
         max(lot_fee_share_agg) AS lot_fee_share_agg
  FROM decl GROUP BY account_id, refid),
dates AS (
  SELECT account_id, asset_sell, max(time) AS sell_time, min(time_founding) AS buy_time
  FROM decl GROUP BY account_id, asset_sell),
tuples AS (
  SELECT DISTINCT account_id, asset_sell, round(buy_cost, 6) AS buy_cost,
         round(buy_fee_cost, 6) AS buy_fee_cost, round(sell_cost_agg, 6) AS sell_cost_agg,
         round(sell_fee_cost_agg, 6) AS sell_fee_cost_agg
  FROM decl),
totals AS (
  SELECT account_id, asset_sell,
         coalesce(sum(buy_cost), 0) AS buy_cost, coalesce(sum(buy_fee_cost), 0) AS buy_fee_cost,
         coalesce(sum(sell_cost_agg), 0) AS sell_cost_agg,
         coalesce(sum(sell_fee_cost_agg), 0) AS sell_fee_cost_agg
  FROM tuples GROUP BY account_id, asset_sell)"""
_REPORT = _FIFO + "," + _PRICES + "," + _VALUATION

_REWARD_STEPS = """
leg_prices AS (
  SELECT refid, asset, time, min(price) AS price, min(time_nearest) AS time_nearest
  FROM (SELECT DISTINCT refid, asset, time, price, time_nearest FROM saved_prices WHERE price IS NOT NULL)
  GROUP BY refid, asset, time HAVING count(*) = 1),
rewards AS (
  SELECT u.account_id, u.txid, u.refid, u.time, u.type, u.asset, u.amount, u.fee,
         p.price, p.time_nearest, CAST(u.amount AS DOUBLE) * p.price AS reward_price
  FROM usable u
  LEFT JOIN leg_prices p ON p.refid = u.refid AND p.asset = u.asset AND p.time = u.time
  WHERE u.asset LIKE '%.S' AND u.type = 'staking')"""
_REWARDS = _LEDGER + "," + _REWARD_STEPS

_REQUEST_KEYS = """
requests AS (
  SELECT min(account_id) AS account_id, refid, asset, time,
         CAST((epoch_us(time) - ((epoch_us(time) % 60000000) + 60000000) % 60000000) / 1000000 AS BIGINT)
           AS timestamp
  FROM usable GROUP BY refid, asset, time)"""
_REQUESTS = _LEDGER + "," + _REQUEST_KEYS

_FIRST_TICKS = """
first_ticks AS (
  SELECT pair, CAST(floor(time / 60) * 60 AS BIGINT) AS minute,
         arg_min(time, (time, id)) AS time, arg_min(id, (time, id)) AS id,
         arg_min(price, (time, id)) AS price
  FROM trade_ticks GROUP BY pair, CAST(floor(time / 60) * 60 AS BIGINT))"""

_BARS = """
bars AS (
  SELECT s.asset, b.timestamp, b.open, b.high, b.low, b.close, b.volume, b.trades
  FROM (SELECT DISTINCT * FROM ohlc_bars) b JOIN bar_sources s ON s.file_name = b.file_name
  UNION ALL
  SELECT 'ZEUR', 1000, 1.0, 1.0, 1.0, 1.0, 1.0, 1)"""

_NEAREST_STEPS = """
nonfiat AS (SELECT * FROM requests WHERE asset <> 'ZEUR'),
before AS (
  SELECT r.refid, r.asset, r.time, r.timestamp, b.timestamp AS bts, b.close AS bclose
  FROM nonfiat r ASOF LEFT JOIN bars b ON b.asset = r.asset AND b.timestamp <= r.timestamp),
after AS (
  SELECT r.refid, r.asset, r.time, a.timestamp AS ats, a.close AS aclose
  FROM nonfiat r ASOF LEFT JOIN bars a ON a.asset = r.asset AND a.timestamp >= r.timestamp),
nearest AS (
  SELECT b.refid, b.time, b.asset,
    CASE WHEN a.ats IS NULL OR (b.bts IS NOT NULL AND b.timestamp - b.bts <= a.ats - b.timestamp)
         THEN b.bts ELSE a.ats END AS nts,
    CASE WHEN a.ats IS NULL OR (b.bts IS NOT NULL AND b.timestamp - b.bts <= a.ats - b.timestamp)
         THEN b.bclose ELSE a.aclose END AS price
  FROM before b JOIN after a ON a.refid = b.refid AND a.asset = b.asset AND a.time = b.time),
nearest_prices AS (
  SELECT refid, time, asset, price,
         CASE WHEN nts IS NULL THEN NULL ELSE date_sub('second', make_timestamp(nts * 1000000), time) END
           AS time_delta,
         CASE WHEN nts IS NULL THEN NULL ELSE make_timestamp(nts * 1000000) END AS time_nearest
  FROM nearest
  UNION ALL
  SELECT refid, time, asset, 1.0, 0, time FROM requests WHERE asset = 'ZEUR')"""
_NEAREST = _REQUESTS + "," + _BARS + "," + _NEAREST_STEPS

LEDGER_SIDES = """
SELECT account_id, txid, refid, time, type, asset, amount, fee,
       CASE WHEN amount < 0 THEN 'sell' WHEN amount >= 0 THEN 'buy' END AS operation
FROM ledger_entries"""

SETTLED_LEGS = "WITH " + _LEDGER + "\nSELECT * FROM settled"

LEDGER_INGEST = "WITH " + _LEDGER + "\nSELECT * FROM usable"

LEDGER_REJECTS = """
SELECT account_id, txid, refid, time, type, asset, amount, fee,
       CASE WHEN amount IS NULL AND fee IS NULL THEN 'both' WHEN amount IS NULL THEN 'amount' ELSE 'fee' END
         AS reason
FROM (SELECT DISTINCT * FROM ledger_entries) WHERE amount IS NULL OR fee IS NULL"""

MULTI_LEG_REFIDS = "WITH " + _LEDGER + """
SELECT account_id, refid, operation, count(*) AS legs FROM settled
GROUP BY account_id, refid, operation HAVING count(*) >= 2"""

TRANSACTIONS = "WITH " + _TX + "\nSELECT * FROM tx"

FEE_SELECTION = "WITH " + _TX + """
SELECT account_id, refid, fee_buy, fee_sell, fee_on, fee, fee_pct,
       CASE WHEN fee_sell > 0 AND fee_buy > 0 THEN fee_buy ELSE 0 END AS fee_dropped
FROM fees"""

ASSETS = "WITH " + _LEDGER + """
SELECT account_id, asset, asset LIKE '%.S' AS staked, count(*) AS rows
FROM usable GROUP BY account_id, asset"""

PAIR_LOOKUP = """
SELECT a.asset, p.pair,
       CASE WHEN p.asset IS NULL THEN 'unknown' WHEN p.pair IS NULL THEN 'fiat' ELSE 'market' END AS status
FROM (SELECT DISTINCT asset FROM ledger_entries) a LEFT JOIN pair_map p ON p.asset = a.asset"""

UNKNOWN_ASSETS = """
SELECT asset, count(*) AS rows, count(DISTINCT account_id) AS accounts
FROM ledger_entries WHERE asset NOT IN (SELECT asset FROM pair_map) GROUP BY asset"""

AUDIT_LEG_TIMES = "WITH " + _TX + """
SELECT account_id, refid, time AS buy_time, sell_time,
       epoch_us(sell_time) - epoch_us(time) AS gap_us
FROM tx0 WHERE asset_sell IS NOT NULL AND time <> sell_time"""

FIFO_ALLOCATIONS = "WITH " + _FIFO + """
SELECT account_id, asset, refid, refid_foundings, quantity, time, time_founding FROM alloc"""

INVENTORY = "WITH " + _FIFO + "\nSELECT * FROM inv"

OPEN_LOTS = "WITH " + _FIFO + """
SELECT t.account_id, t.refid, t.asset_buy AS asset, t.time, t.amount_buy,
       CAST(t.amount_buy - coalesce(u.used, 0) AS DECIMAL(28,10)) AS remaining
FROM tx t
LEFT JOIN (SELECT account_id, refid_foundings, sum(quantity) AS used FROM alloc GROUP BY ALL) u
  ON u.account_id = t.account_id AND u.refid_foundings = t.refid
WHERE t.amount_buy > 0 AND t.amount_buy - coalesce(u.used, 0) > 0"""

UNMATCHED_SALES = "WITH " + _FIFO + """
SELECT account_id, refid, asset_sell, time, amount_sell FROM tx t
WHERE asset_sell IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM alloc a WHERE a.account_id = t.account_id AND a.refid = t.refid)"""

SALE_COVERAGE_SUMMARY = "WITH " + _FIFO + """,
per_sale AS (
  SELECT t.account_id, t.refid, t.asset_sell, t.amount_sell, count(a.refid) AS n, sum(a.quantity) AS allocated
  FROM tx t LEFT JOIN alloc a ON a.account_id = t.account_id AND a.refid = t.refid
  WHERE t.asset_sell IS NOT NULL GROUP BY ALL)
SELECT asset_sell, count(*) AS sales, sum(n) AS allocations,
       count(*) FILTER (WHERE n > 0 AND allocated = -amount_sell) AS "full",
       count(*) FILTER (WHERE n > 0 AND allocated <> -amount_sell) AS partly,
       count(*) FILTER (WHERE n = 0) AS unmatched
FROM per_sale GROUP BY asset_sell"""

AUDIT_LOT_USAGE = "WITH " + _FIFO + """
SELECT u.account_id, u.refid_foundings, u.used, t.amount_buy
FROM (SELECT account_id, refid_foundings, CAST(sum(quantity) AS DECIMAL(38,10)) AS used FROM alloc GROUP BY ALL) u
LEFT JOIN tx t ON t.account_id = u.account_id AND t.refid = u.refid_foundings
WHERE t.amount_buy IS NULL OR u.used > t.amount_buy"""

AUDIT_LOT_TIMING = "WITH " + _FIFO + """
SELECT account_id, refid, refid_foundings, time, time_founding FROM inv
WHERE refid_foundings IS NOT NULL AND time <= time_founding"""

AUDIT_SHORTFALLS = "WITH " + _FIFO + """,
per_sale AS (
  SELECT t.account_id, t.refid, t.asset_sell, t.time, t.amount_sell,
         CAST(coalesce(sum(a.quantity), 0) AS DECIMAL(38,10)) AS allocated
  FROM tx t LEFT JOIN alloc a ON a.account_id = t.account_id AND a.refid = t.refid
  WHERE t.asset_sell IS NOT NULL GROUP BY ALL)
SELECT *, CAST(-amount_sell - allocated AS DECIMAL(38,10)) AS shortfall FROM per_sale
WHERE -amount_sell - allocated > 0"""

NET_POSITIONS = "WITH " + _LEDGER + """
SELECT account_id, asset, count(*) AS legs, CAST(sum(amount - fee) AS DECIMAL(38,10)) AS net
FROM settled GROUP BY account_id, asset"""

PENDING_ENTRIES = "WITH " + _LEDGER + """
SELECT p.account_id, p.refid, p.time, p.type, p.asset, p.amount,
       s.settled_time IS NOT NULL AS settled, s.settled_time
FROM usable p
LEFT JOIN (SELECT account_id, refid, asset, min(time) AS settled_time FROM usable
           WHERE txid IS NOT NULL GROUP BY ALL) s
  ON s.account_id = p.account_id AND s.refid = p.refid AND s.asset = p.asset
WHERE p.txid IS NULL"""

PRICE_REQUESTS = "WITH " + _REQUESTS + "\nSELECT * FROM requests"

AUDIT_TIMESTAMPS = "WITH " + _REQUESTS + """
SELECT refid, asset, time, timestamp FROM requests
WHERE make_timestamp(timestamp * 1000000) <> date_trunc('minute', time)"""

EARLIEST_TICK_PER_MINUTE = "WITH " + _FIRST_TICKS + "\nSELECT * FROM first_ticks"

_FORWARD_STEPS = """
resolved AS (
  SELECT r.*, m.pair, m.asset IS NOT NULL AS known
  FROM requests r LEFT JOIN pair_map m ON m.asset = r.asset),
fwd AS (
  SELECT r.refid, r.time, r.asset, r.pair, r.known, f.price AS found
  FROM resolved r ASOF LEFT JOIN first_ticks f ON f.pair = r.pair AND f.minute >= r.timestamp),
forward_prices AS (
  SELECT refid, time, asset,
         CASE WHEN NOT known THEN NULL WHEN pair IS NULL THEN 1.0 ELSE found END AS price,
         CAST(NULL AS BIGINT) AS time_delta, time AS time_nearest
  FROM fwd)"""
_FORWARD = _REQUESTS + "," + _FIRST_TICKS + "," + _FORWARD_STEPS

PRICE_FORWARD_ASOF = "WITH " + _FORWARD + "\nSELECT * FROM forward_prices"

BARS_TAGGED = "WITH " + _BARS + "\nSELECT * FROM bars"

PRICE_NEAREST_ASOF = "WITH " + _NEAREST + "\nSELECT * FROM nearest_prices"

PRICE_STALENESS = "WITH " + _NEAREST + """
SELECT asset, count(*) AS requests, count(price) AS priced, max(abs(time_delta)) AS max_abs_delta,
       avg(abs(time_delta)) AS mean_abs_delta, count(*) FILTER (WHERE abs(time_delta) > 3600) AS over_hour
FROM nearest_prices GROUP BY asset"""

SAVED_PRICES_SCAN = "SELECT refid, time, asset, price, time_delta, time_nearest FROM saved_prices"

DISTINCT_PRICES = "WITH " + _PRICES + "\nSELECT * FROM dp"

CONFLICTING_PRICES = """
SELECT asset, time, count(DISTINCT price) AS prices, min(price) AS min_price, max(price) AS max_price,
       count(DISTINCT refid) AS refids
FROM saved_prices GROUP BY asset, time HAVING count(DISTINCT price) >= 2"""

MINUTE_BARS_FROM_TICKS = """
SELECT pair, CAST(floor(time / 60) * 60 AS BIGINT) AS minute,
       arg_min(price, (time, id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (time, id)) AS close, sum(volume) AS volume, count(*) AS trades
FROM (SELECT DISTINCT ON (pair, id) * FROM trade_ticks)
GROUP BY pair, CAST(floor(time / 60) * 60 AS BIGINT)"""

PRICED_TRANSACTIONS = "WITH " + _REPORT + """
SELECT account_id, refid, time, asset_buy, amount_buy, asset_sell, amount_sell, fee_on, fee, fee_pct,
       price_buy, price_sell, fee_price
FROM pt"""

COST_REPORT = "WITH " + _REPORT + """
SELECT account_id, refid, time, asset_buy, amount_buy, asset_sell, amount_sell, refid_foundings,
       quantity, time_founding, quantity_pct, price_buy, fee_price_buy, fee_buy, price_sell,
       fee_price_sell, fee_sell, buy_cost, buy_fee_cost, sell_cost, sell_fee_cost, sell_cost_agg,
       sell_fee_cost_agg
FROM report"""

SALE_COST_TOTALS = "WITH " + _REPORT + """
SELECT account_id, refid, max(asset_sell) AS asset_sell, max(buy_cost) AS buy_cost,
       max(buy_fee_cost) AS buy_fee_cost, max(sell_cost_agg) AS sell_cost_agg,
       max(sell_fee_cost_agg) AS sell_fee_cost_agg, count(refid_foundings) AS lots
FROM report GROUP BY account_id, refid"""

DISPOSAL_GAINS = "WITH " + _REPORT + """
SELECT account_id, refid, asset_sell, time, buy_cost, buy_fee_cost, sell_cost_agg, sell_fee_cost_agg,
       buy_cost - sell_cost_agg AS gain
FROM sales"""

HOLDING_DATES = "WITH " + _REPORT + "\nSELECT * FROM dates"

ASSET_TOTALS = "WITH " + _REPORT + "\nSELECT * FROM totals"

_DECLARABLES_SELECT = """
SELECT t.account_id, t.asset_sell, t.buy_cost + t.buy_fee_cost AS buy_cost, t.buy_fee_cost,
       t.sell_cost_agg + t.sell_fee_cost_agg AS sell_cost, t.sell_fee_cost_agg AS sell_fee_cost,
       d.sell_time, d.buy_time,
       (t.buy_cost + t.buy_fee_cost) - (t.sell_cost_agg + t.sell_fee_cost_agg) AS gain
FROM totals t JOIN dates d ON d.account_id = t.account_id AND d.asset_sell = t.asset_sell"""
DECLARABLES = "WITH " + _REPORT + _DECLARABLES_SELECT

# The whole run priced from market trades or from bars: the generated price
# table replaces the saved one.
TAX_REPORT_FROM_TICKS = (
    "WITH " + _FORWARD + "," + _PAIRING + "," + _MATCHING + "," + _distinct_prices("forward_prices")
    + "," + _VALUATION + _DECLARABLES_SELECT
)
TAX_REPORT_FROM_BARS = (
    "WITH " + _NEAREST + "," + _PAIRING + "," + _MATCHING + "," + _distinct_prices("nearest_prices")
    + "," + _VALUATION + _DECLARABLES_SELECT
)

DECLARABLES_CORRECTED = "WITH " + _REPORT + """,
c AS (
  SELECT account_id, asset_sell, coalesce(sum(buy_cost), 0) AS proceeds,
         coalesce(sum(buy_fee_cost), 0) AS buy_fee_cost, coalesce(sum(sell_cost_agg), 0) AS basis,
         coalesce(sum(lot_fee_share_agg), 0) AS sell_fee_cost, max(time) AS sell_time,
         min(first_lot_time) AS buy_time
  FROM sales GROUP BY account_id, asset_sell)
SELECT account_id, asset_sell, proceeds - buy_fee_cost AS buy_cost, buy_fee_cost,
       basis + sell_fee_cost AS sell_cost, sell_fee_cost, sell_time, buy_time,
       (proceeds - buy_fee_cost) - (basis + sell_fee_cost) AS gain
FROM c"""

GAINS_BY_SALE_YEAR = "WITH " + _REPORT + """,
y AS (
  SELECT account_id, asset_sell, CAST(year(time) AS INTEGER) AS year, count(*) AS sales,
         coalesce(sum(buy_cost), 0) AS proceeds, coalesce(sum(buy_fee_cost), 0) AS disposal_fees,
         coalesce(sum(sell_cost_agg), 0) AS basis, coalesce(sum(sell_fee_cost_agg), 0) AS lot_fees
  FROM sales GROUP BY ALL)
SELECT *, proceeds + disposal_fees - basis - lot_fees AS gain FROM y"""

WASH_SALES = "WITH " + _REPORT + """,
lots AS (SELECT account_id, refid, max(time_founding) AS newest_lot FROM decl GROUP BY ALL),
found AS (
  SELECT s.account_id, s.refid, s.asset_sell, s.time, s.buy_cost - s.sell_cost_agg AS gain,
         max(p.time) FILTER (p.time < s.time AND p.time > l.newest_lot) AS bought_before,
         min(p.time) FILTER (p.time >= s.time) AS bought_after
  FROM sales s
  JOIN lots l ON l.account_id = s.account_id AND l.refid = s.refid
  JOIN tx p ON p.account_id = s.account_id AND p.asset_buy = s.asset_sell AND p.asset_sell <> p.asset_buy
           AND p.time BETWEEN s.time - INTERVAL 30 DAY AND s.time + INTERVAL 30 DAY
  WHERE s.buy_cost - s.sell_cost_agg <= -0.005
  GROUP BY ALL)
SELECT * FROM found WHERE bought_before IS NOT NULL OR bought_after IS NOT NULL"""

SWAP_DISPOSALS = "WITH " + _REPORT + """
SELECT account_id, refid, time, asset_sell, asset_buy, amount_sell, amount_buy, buy_cost, sell_cost_agg,
       buy_cost - sell_cost_agg AS gain
FROM sales
WHERE asset_sell NOT IN (SELECT asset FROM pair_map WHERE pair IS NULL)
  AND asset_buy NOT IN (SELECT asset FROM pair_map WHERE pair IS NULL)"""

FEE_COSTS_BY_ASSET = "WITH " + _REPORT + """
SELECT account_id, fee_on, count(*) AS transactions, CAST(sum(fee) AS DECIMAL(38,10)) AS fee_total,
       sum(CAST(fee AS DOUBLE) * fee_price) AS fee_cost, count(*) FILTER (WHERE fee_price IS NULL) AS unpriced
FROM pt WHERE fee > 0 GROUP BY account_id, fee_on"""

UNPRICED_LEGS = "WITH " + _REPORT + """
SELECT account_id, refid, time, asset_buy, fee_on,
       CASE WHEN price_buy IS NULL AND fee > 0 AND fee_price IS NULL THEN 'both'
            WHEN price_buy IS NULL THEN 'asset' ELSE 'fee' END AS missing
FROM pt WHERE price_buy IS NULL OR (fee > 0 AND fee_price IS NULL)"""

HOLDINGS_VALUATION = "WITH " + _FIFO + "," + _BARS + """,
open_lots AS (
  SELECT t.account_id, t.asset_buy AS asset, t.amount_buy - coalesce(u.used, 0) AS remaining
  FROM tx t
  LEFT JOIN (SELECT account_id, refid_foundings, sum(quantity) AS used FROM alloc GROUP BY ALL) u
    ON u.account_id = t.account_id AND u.refid_foundings = t.refid
  WHERE t.amount_buy > 0 AND t.amount_buy - coalesce(u.used, 0) > 0),
last_close AS (SELECT asset, arg_max(close, timestamp) AS last_close FROM bars GROUP BY asset),
held AS (
  SELECT account_id, asset, CAST(sum(remaining) AS DECIMAL(38,10)) AS open_quantity, count(*) AS lots
  FROM open_lots GROUP BY ALL)
SELECT h.account_id, h.asset, h.open_quantity, h.lots, c.last_close,
       CAST(h.open_quantity AS DOUBLE) * c.last_close AS value
FROM held h LEFT JOIN last_close c ON c.asset = h.asset"""

STAKING_REWARDS = "WITH " + _REWARDS + """
SELECT *, coalesce(sum(reward_price) OVER (PARTITION BY account_id, asset), 0) AS reward_price_total
FROM rewards"""

STAKING_TOTALS = "WITH " + _REWARDS + """
SELECT account_id, asset, count(*) AS rewards, CAST(sum(amount) AS DECIMAL(38,10)) AS amount,
       count(*) FILTER (WHERE price IS NULL) AS unpriced, coalesce(sum(reward_price), 0) AS reward_price_total
FROM rewards GROUP BY account_id, asset"""

STAKING_INCOME_BY_MONTH = "WITH " + _REWARDS + """
SELECT account_id, asset, CAST(date_trunc('month', time) AS DATE) AS month, count(*) AS rewards,
       CAST(sum(amount) AS DECIMAL(38,10)) AS amount, coalesce(sum(reward_price), 0) AS reward_price_total,
       count(*) FILTER (WHERE price IS NULL) AS unpriced
FROM rewards GROUP BY ALL"""

CORRECTED_GAINS_BY_YEAR = "WITH " + _REPORT + """,
y AS (
  SELECT account_id, CAST(year(time) AS INTEGER) AS year, count(*) AS sales,
         coalesce(sum(buy_cost), 0) AS proceeds, coalesce(sum(buy_fee_cost), 0) AS disposal_fees,
         coalesce(sum(sell_cost_agg), 0) AS basis, coalesce(sum(lot_fee_share_agg), 0) AS lot_fees
  FROM sales GROUP BY ALL)
SELECT *, proceeds - disposal_fees - basis - lot_fees AS gain FROM y"""

DROPPED_FEES = "WITH " + _TX + "," + _PRICES + """
SELECT f.account_id, f.asset_buy AS asset, count(*) AS transactions,
       CAST(sum(f.fee_buy) AS DECIMAL(38,10)) AS fee_dropped,
       sum(CAST(f.fee_buy AS DOUBLE) * p.price) AS fee_dropped_eur,
       count(*) FILTER (WHERE p.price IS NULL) AS unpriced
FROM fees f LEFT JOIN dp p ON p.asset = f.asset_buy AND p.time = f.time
WHERE f.fee_sell > 0 AND f.fee_buy > 0
GROUP BY f.account_id, f.asset_buy"""

YEAR_END_HOLDINGS = "WITH " + _REPORT + """,
ly AS (SELECT max(year(time)) AS last_year FROM tx),
lot_years AS (
  SELECT t.account_id, t.refid, t.asset_buy AS asset, t.amount_buy, pt.price_buy AS price, y.year
  FROM tx t JOIN pt ON pt.account_id = t.account_id AND pt.refid = t.refid, ly,
       LATERAL (SELECT unnest(range(year(t.time), ly.last_year + 1)) AS year) y
  WHERE t.amount_buy > 0),
held AS (
  SELECT l.*, l.amount_buy - coalesce((
           SELECT sum(a.quantity) FROM alloc a
           WHERE a.account_id = l.account_id AND a.refid_foundings = l.refid AND year(a.time) <= l.year), 0)
         AS remaining
  FROM lot_years l)
SELECT account_id, asset, CAST(year AS INTEGER) AS year, count(*) AS lots,
       CAST(sum(remaining) AS DECIMAL(38,10)) AS quantity,
       sum(CAST(remaining AS DOUBLE) * price) AS cost_basis,
       count(*) FILTER (WHERE price IS NULL) AS unpriced
FROM held WHERE remaining > 0 GROUP BY ALL"""

REPORT_EXPORT = "WITH " + _REPORT + "," + _REWARD_STEPS + """,
declared AS (""" + _DECLARABLES_SELECT + """),
counts AS (
  SELECT 'report' AS output, count(*) AS n FROM report
  UNION ALL SELECT 'declarables', count(*) FROM declared
  UNION ALL SELECT 'staking_rewards', count(*) FROM rewards)
SELECT c.output, f.format, c.n AS rows
FROM counts c, (SELECT 'table' AS format UNION ALL SELECT 'csv') f"""

# Trade-endpoint responses: bodies that parse, with an object 'result' holding a
# key other than 'last'; one row per element of the first such key's list.
TICK_DECODE = """
WITH p AS (
  SELECT request_id, pair, body FROM tick_payloads WHERE body <> '' AND json_valid(body)),
r AS (
  SELECT request_id, pair, json_extract(body, '$.result') AS res FROM p
  WHERE json_type(json_extract(body, '$.result')) = 'OBJECT'),
k AS (
  SELECT request_id, pair, res, list_filter(json_keys(res), lambda x: x <> 'last')[1] AS key FROM r),
t AS (
  SELECT request_id, pair, json_extract(res, '$."' || key || '"') AS trades
  FROM k WHERE key IS NOT NULL),
e AS (
  SELECT request_id, pair, trades, unnest(range(CAST(json_array_length(trades) AS BIGINT))) AS position FROM t)
SELECT request_id, pair, CAST(position AS INTEGER) AS position,
       TRY_CAST(json_extract_string(trades, '$[' || position || '][0]') AS DOUBLE) AS price,
       TRY_CAST(json_extract_string(trades, '$[' || position || '][1]') AS DOUBLE) AS volume,
       TRY_CAST(json_extract_string(trades, '$[' || position || '][2]') AS DOUBLE) AS time,
       json_extract_string(trades, '$[' || position || '][3]') AS buy_sell,
       json_extract_string(trades, '$[' || position || '][4]') AS market_limit,
       json_extract_string(trades, '$[' || position || '][5]') AS misc,
       TRY_CAST(json_extract_string(trades, '$[' || position || '][6]') AS BIGINT) AS id
FROM e"""

# Last in, first out: the stock of an asset cut at every height where a lot or sale
# begins or ends; in each slice, a sale takes the latest lot before it.
_NEWEST_FIRST = """
stock AS (
  SELECT *, row_number() OVER w AS n, supplied - demanded - least(0, low) AS after
  FROM run2 WINDOW w AS (PARTITION BY account_id, asset ORDER BY time, kind, refid)),
layer AS (
  SELECT account_id, asset, kind, refid, n, least(before, after) AS low, greatest(before, after) AS high
  FROM (SELECT *, coalesce(lag(after) OVER (PARTITION BY account_id, asset ORDER BY n), 0) AS before FROM stock)),
cut AS (
  SELECT account_id, asset, h, lead(h) OVER (PARTITION BY account_id, asset ORDER BY h) AS next
  FROM (SELECT account_id, asset, low AS h FROM layer UNION SELECT account_id, asset, high FROM layer)),
slice AS (
  SELECT l.*, c.h, c.next - c.h AS size FROM layer l
  JOIN cut c ON c.account_id = l.account_id AND c.asset = l.asset AND c.h >= l.low AND c.h < l.high),
newest AS (
  SELECT s.account_id, s.refid, l.refid AS lot, sum(s.size) AS quantity
  FROM (SELECT * FROM slice WHERE kind = 0) s
  ASOF JOIN (SELECT * FROM slice WHERE kind = 1) l
    ON l.account_id = s.account_id AND l.asset = s.asset AND l.h = s.h AND l.n < s.n
  GROUP BY ALL),
newest_basis AS (
  SELECT n.account_id, n.refid, sum(CAST(n.quantity AS DOUBLE) * pt.price_buy) AS basis
  FROM newest n JOIN pt ON pt.account_id = n.account_id AND pt.refid = n.lot GROUP BY ALL)"""

STRATEGY_COMPARISON = "WITH " + _REPORT + "," + _NEWEST_FIRST + """
SELECT s.account_id, s.asset_sell, CAST(year(s.time) AS INTEGER) AS year, count(*) AS sales,
       coalesce(sum(s.buy_cost - s.sell_cost_agg), 0) AS fifo_gain,
       coalesce(sum(CASE WHEN s.buy_fee_cost IS NOT NULL THEN s.buy_cost - coalesce(b.basis, 0) END), 0) AS lifo_gain
FROM sales s LEFT JOIN newest_basis b ON b.account_id = s.account_id AND b.refid = s.refid
GROUP BY ALL"""

# Average cost: each pool followed event by event.
AVERAGE_COST_GAINS = "WITH RECURSIVE " + _FIFO + "," + _PRICES + """,
event AS (
  SELECT e.account_id, e.asset, e.time, e.kind, e.refid, e.qty, CAST(t.amount_buy AS DOUBLE) * dp.price AS worth,
         row_number() OVER (PARTITION BY e.account_id, e.asset ORDER BY e.time, e.kind, e.refid) AS n
  FROM ev e JOIN tx t ON t.account_id = e.account_id AND t.refid = e.refid
  LEFT JOIN dp ON dp.asset = t.asset_buy AND dp.time = t.time),
pool AS (
  SELECT account_id, asset, CAST(0 AS BIGINT) AS n, CAST(0 AS DECIMAL(38,10)) AS held, CAST(0 AS DOUBLE) AS cost,
         CAST(0 AS DECIMAL(38,10)) AS taken, CAST(0 AS DOUBLE) AS basis
  FROM event GROUP BY account_id, asset
  UNION ALL
  SELECT account_id, asset, n, held + CASE WHEN kind = 1 THEN qty ELSE -taken END,
         CASE WHEN kind = 1 THEN cost + coalesce(worth, 0) WHEN taken = held THEN 0 ELSE cost - basis END, taken, basis
  FROM (SELECT e.account_id, e.asset, e.n, e.kind, e.qty, e.worth, p.held, p.cost, CAST(least(e.qty, p.held) AS DECIMAL(38,10)) AS taken,
               CASE WHEN p.held > 0 THEN p.cost * CAST(least(e.qty, p.held) AS DOUBLE) / CAST(p.held AS DOUBLE) ELSE 0 END AS basis
        FROM pool p JOIN event e ON e.account_id = p.account_id AND e.asset = p.asset AND e.n = p.n + 1))
SELECT e.account_id, e.refid, e.asset AS asset_sell, e.time, CAST(p.taken AS DECIMAL(28,10)) AS quantity, e.worth AS proceeds,
       p.basis, e.worth - p.basis AS gain
FROM event e JOIN pool p ON p.account_id = e.account_id AND p.asset = e.asset AND p.n = e.n
WHERE e.kind = 0 AND e.asset <> 'ZEUR'"""

GAINS_BY_HOLDING_PERIOD = "WITH " + _REPORT + """,
part AS (
  SELECT account_id, refid, asset_sell, time, amount_sell, buy_cost, quantity, sell_cost,
         CASE WHEN time > time_founding + INTERVAL 1 YEAR THEN 'long' ELSE 'short' END AS term
  FROM decl WHERE refid_foundings IS NOT NULL
  UNION ALL
  SELECT account_id, refid, asset_sell, time, amount_sell, buy_cost, -amount_sell - coalesce(sum(quantity), 0), NULL, 'unmatched'
  FROM decl GROUP BY account_id, refid, asset_sell, time, amount_sell, buy_cost HAVING -amount_sell - coalesce(sum(quantity), 0) > 0),
total AS (
  SELECT account_id, asset_sell, CAST(year(time) AS INTEGER) AS year, term, CAST(sum(quantity) AS DECIMAL(38,10)) AS quantity,
         coalesce(sum(buy_cost * CAST(quantity AS DOUBLE) / CAST(-amount_sell AS DOUBLE)), 0) AS proceeds,
         coalesce(sum(sell_cost) FILTER (WHERE buy_cost IS NOT NULL), 0) AS basis
  FROM part GROUP BY ALL)
SELECT *, proceeds - basis AS gain FROM total"""

# Every lot looked at on every year's end.
REALISED_VS_UNREALISED = "WITH " + _REPORT + "," + _BARS + """,
years AS (
  SELECT account_id, unnest(range(min(year(time)), (SELECT max(year(time)) + 1 FROM tx))) AS year FROM tx GROUP BY account_id),
held AS (
  SELECT y.account_id, y.year, t.asset_buy AS asset, dp.price, make_timestamp(y.year + 1, 1, 1, 0, 0, 0) AS year_end,
         CAST(t.amount_buy - coalesce((
           SELECT sum(a.quantity) FROM alloc a
           WHERE a.account_id = t.account_id AND a.refid_foundings = t.refid AND year(a.time) <= y.year), 0) AS DOUBLE) AS remaining
  FROM years y JOIN tx t ON t.account_id = y.account_id AND year(t.time) <= y.year AND t.amount_buy > 0 AND t.asset_buy <> 'ZEUR'
  LEFT JOIN dp ON dp.asset = t.asset_buy AND dp.time = t.time),
valued AS (
  SELECT h.*, b.close FROM (SELECT * FROM held WHERE remaining > 0) h
  ASOF LEFT JOIN (SELECT *, make_timestamp(timestamp * 1000000) AS at FROM bars) b ON b.asset = h.asset AND b.at < h.year_end),
holdings AS (
  SELECT account_id, year, sum(remaining * price) FILTER (WHERE close IS NOT NULL) AS cost,
         sum(remaining * close) FILTER (WHERE price IS NOT NULL) AS value,
         count(*) FILTER (WHERE price IS NULL OR close IS NULL) AS unpriced
  FROM valued GROUP BY ALL),
realised AS (
  SELECT account_id, year(time) AS year, sum(coalesce(buy_cost, 0) + coalesce(buy_fee_cost, 0) - coalesce(sell_cost_agg, 0) - coalesce(sell_fee_cost_agg, 0)) AS gain
  FROM sales GROUP BY ALL),
joined AS (
  SELECT y.account_id, CAST(y.year AS INTEGER) AS year, coalesce(r.gain, 0) AS realised, coalesce(h.cost, 0) AS holdings_cost,
         coalesce(h.value, 0) AS holdings_value, coalesce(h.value, 0) - coalesce(h.cost, 0) AS unrealised, coalesce(h.unpriced, 0) AS unpriced_lots
  FROM years y LEFT JOIN realised r USING (account_id, year) LEFT JOIN holdings h USING (account_id, year))
SELECT account_id, year, realised, holdings_cost, holdings_value, unrealised,
       unrealised - coalesce(lag(unrealised) OVER (PARTITION BY account_id ORDER BY year), 0) AS unrealised_change, unpriced_lots
FROM joined"""

MISSING_HISTORY = """
WITH leg AS (
  SELECT *, CAST(balance - amount + fee AS DECIMAL(38,10)) AS opening, row_number() OVER () AS n
  FROM (SELECT DISTINCT * FROM ledger_entries) WHERE txid IS NOT NULL AND balance IS NOT NULL),
dated AS (
  SELECT l.*, (SELECT max(e.time) FROM leg e WHERE e.account_id = l.account_id AND e.asset = l.asset AND e.time < l.time) AS before
  FROM leg l WHERE opening IS NOT NULL)
SELECT account_id, asset, txid, refid, time, opening, before IS NULL AS first FROM dated d
WHERE NOT EXISTS (
    SELECT 1 FROM leg e WHERE e.account_id = d.account_id AND e.asset = d.asset AND e.n <> d.n
      AND e.time IN (d.time, d.before) AND e.balance = d.opening)
  AND NOT (before IS NULL AND opening = 0)"""

PRICE_TABLE_COMPLETED = "WITH " + _NEAREST + "," + _FIRST_TICKS + "," + _PRICES + """,
asked AS (
  SELECT r.*, m.pair, m.asset IS NOT NULL AND m.pair IS NULL AS fiat, dp.price AS saved, n.price AS close, n.time_delta AS gap,
         n.time_nearest AS bar_time
  FROM requests r LEFT JOIN pair_map m ON m.asset = r.asset LEFT JOIN dp ON dp.asset = r.asset AND dp.time = r.time
  LEFT JOIN nearest_prices n ON n.refid = r.refid AND n.asset = r.asset AND n.time = r.time),
found AS (
  SELECT a.*, f.price AS traded, f.time - a.timestamp AS trade_gap, abs(epoch(a.bar_time) - a.timestamp) AS bar_gap
  FROM asked a ASOF LEFT JOIN first_ticks f ON f.pair = a.pair AND f.minute >= a.timestamp),
chosen AS (
  SELECT *, CASE WHEN fiat THEN 'fiat' WHEN saved IS NOT NULL THEN 'saved'
                 WHEN traded IS NOT NULL AND (close IS NULL OR trade_gap <= bar_gap) THEN 'trade'
                 WHEN close IS NOT NULL THEN 'bar' END AS source
  FROM found)
SELECT refid, time, asset,
       CASE source WHEN 'fiat' THEN 1.0 WHEN 'saved' THEN saved WHEN 'trade' THEN traded WHEN 'bar' THEN close END AS price,
       CASE WHEN source = 'bar' THEN gap END AS time_delta, CASE WHEN source = 'bar' THEN bar_time ELSE time END AS time_nearest, source
FROM chosen"""

PRICE_FETCH_LIST = "WITH " + _REQUESTS + "," + _PRICES + ", decoded AS (" + TICK_DECODE + """)
SELECT m.pair, r.timestamp AS since, count(*) AS requests
FROM requests r JOIN pair_map m ON m.asset = r.asset AND m.pair IS NOT NULL
WHERE NOT EXISTS (SELECT 1 FROM dp WHERE dp.asset = r.asset AND dp.time = r.time)
  AND NOT EXISTS (SELECT 1 FROM tick_payloads p JOIN decoded d ON d.request_id = p.request_id
                  WHERE p.pair = m.pair AND p.since = r.timestamp AND d.price IS NOT NULL)
GROUP BY ALL"""

STOCK_RECONCILIATION = "WITH " + _FIFO + """,
lot AS (
  SELECT t.account_id, t.asset_buy AS asset, t.amount_buy - coalesce(sum(a.quantity), 0) AS remaining
  FROM tx t LEFT JOIN alloc a ON a.account_id = t.account_id AND a.refid_foundings = t.refid
  WHERE t.amount_buy > 0 GROUP BY t.account_id, t.refid, t.asset_buy, t.amount_buy),
gap AS (
  SELECT t.account_id, t.asset_sell AS asset, -t.amount_sell - coalesce(sum(a.quantity), 0) AS missing
  FROM tx t LEFT JOIN alloc a ON a.account_id = t.account_id AND a.refid = t.refid
  WHERE t.asset_sell IS NOT NULL GROUP BY t.account_id, t.refid, t.asset_sell, t.amount_sell),
leg AS (
  SELECT s.account_id, s.asset, sum(s.amount - s.fee) AS net, sum(s.fee) AS fees,
         sum(-s.amount) FILTER (WHERE s.operation = 'sell' AND t.refid IS NULL) AS unpaired_out,
         sum(s.amount) FILTER (WHERE s.operation = 'buy' AND t.refid IS NULL) AS unpaired_in
  FROM settled s LEFT JOIN tx t ON t.account_id = s.account_id AND t.refid = s.refid GROUP BY ALL)
SELECT account_id, asset, coalesce((SELECT sum(remaining) FROM lot WHERE lot.account_id = leg.account_id AND lot.asset = leg.asset), 0) AS lots,
       net, fees, coalesce(unpaired_out, 0) AS unpaired_out, coalesce(unpaired_in, 0) AS unpaired_in,
       coalesce((SELECT sum(missing) FROM gap WHERE gap.account_id = leg.account_id AND gap.asset = leg.asset), 0) AS shortfall
FROM leg"""

UNLISTED_ASSET_PRICES = "WITH " + _TX + """,
asked AS (
  SELECT DISTINCT asset, time, regexp_replace(asset, '\\.S$', '') AS plain FROM usable WHERE asset NOT IN (SELECT asset FROM pair_map)),
euro AS (
  SELECT regexp_replace(asset_buy, '\\.S$', '') AS plain, time, abs(amount_sell) AS euros, abs(amount_buy) AS units FROM tx
  WHERE asset_sell = 'ZEUR' AND asset_buy <> 'ZEUR' AND amount_buy <> 0 AND amount_sell <> 0
  UNION ALL
  SELECT regexp_replace(asset_sell, '\\.S$', ''), time, abs(amount_buy), abs(amount_sell) FROM tx
  WHERE asset_buy = 'ZEUR' AND asset_sell <> 'ZEUR' AND amount_buy <> 0 AND amount_sell <> 0),
traded AS (
  SELECT plain, time, CAST(sum(euros) AS DOUBLE) / CAST(sum(units) AS DOUBLE) AS price, count(*) AS trades FROM euro GROUP BY plain, time),
ranked AS (
  SELECT a.asset, a.time, t.price, t.time AS time_nearest, coalesce(t.trades, 0) AS trades,
         row_number() OVER (PARTITION BY a.asset, a.time ORDER BY abs(epoch_us(t.time) - epoch_us(a.time)), t.time) AS n
  FROM asked a LEFT JOIN traded t ON t.plain = a.plain)
SELECT asset, time, price, time_nearest, trades FROM ranked WHERE n = 1"""

# Holdings and payments added up anew for every month.
PORTFOLIO_HISTORY = "WITH " + _LEDGER + "," + _BARS + """,
leg AS (SELECT u.*, p.asset IS NOT NULL AND p.pair IS NULL AS fiat FROM usable u LEFT JOIN pair_map p ON p.asset = u.asset WHERE txid IS NOT NULL),
close AS (SELECT asset, make_timestamp(timestamp * 1000000) AS at, close FROM bars),
months AS (
  SELECT account_id, unnest(generate_series(date_trunc('month', min(time)), (SELECT max(time) FROM leg), INTERVAL 1 MONTH)) AS month
  FROM leg GROUP BY account_id),
held AS (
  SELECT m.account_id, m.month, m.month + INTERVAL 1 MONTH AS month_end, l.asset, l.fiat, sum(l.amount - l.fee) AS quantity
  FROM months m JOIN leg l ON l.account_id = m.account_id AND l.time < m.month + INTERVAL 1 MONTH GROUP BY ALL),
valued AS (
  SELECT h.*, CASE WHEN h.fiat THEN 1.0 ELSE c.close END AS worth
  FROM held h ASOF LEFT JOIN close c ON c.asset = h.asset AND c.at < h.month_end),
payment AS (
  SELECT l.account_id, l.time, CAST(l.amount AS DOUBLE) * CASE WHEN l.fiat THEN 1.0 ELSE c.close END AS paid
  FROM (SELECT * FROM leg WHERE type IN ('deposit', 'withdrawal')) l ASOF LEFT JOIN close c ON c.asset = l.asset AND c.at < l.time)
SELECT v.account_id, CAST(v.month AS DATE) AS month, coalesce(sum(CAST(quantity AS DOUBLE) * worth), 0) AS value,
       coalesce((SELECT sum(paid) FROM payment p WHERE p.account_id = v.account_id AND p.time < v.month + INTERVAL 1 MONTH), 0) AS paid_in,
       count(*) FILTER (WHERE quantity <> 0 AND worth IS NULL) AS unpriced_assets
FROM valued v GROUP BY v.account_id, v.month"""

# Query name -> reference SQL. Jobs that write tables return the rows of the
# query they save, so they share that query's SQL.
REFERENCE_SQL = {
    "ledger_sides": LEDGER_SIDES,
    "settled_legs": SETTLED_LEGS,
    "ledger_ingest": LEDGER_INGEST,
    "ledger_rejects": LEDGER_REJECTS,
    "multi_leg_refids": MULTI_LEG_REFIDS,
    "transactions": TRANSACTIONS,
    "fee_selection": FEE_SELECTION,
    "assets": ASSETS,
    "pair_lookup": PAIR_LOOKUP,
    "unknown_assets": UNKNOWN_ASSETS,
    "audit_leg_times": AUDIT_LEG_TIMES,
    "fifo_allocations": FIFO_ALLOCATIONS,
    "inventory": INVENTORY,
    "open_lots": OPEN_LOTS,
    "unmatched_sales": UNMATCHED_SALES,
    "sale_coverage_summary": SALE_COVERAGE_SUMMARY,
    "audit_lot_usage": AUDIT_LOT_USAGE,
    "audit_lot_timing": AUDIT_LOT_TIMING,
    "audit_shortfalls": AUDIT_SHORTFALLS,
    "net_positions": NET_POSITIONS,
    "pending_entries": PENDING_ENTRIES,
    "price_requests": PRICE_REQUESTS,
    "audit_timestamps": AUDIT_TIMESTAMPS,
    "earliest_tick_per_minute": EARLIEST_TICK_PER_MINUTE,
    "price_forward_asof": PRICE_FORWARD_ASOF,
    "price_table_from_ticks": PRICE_FORWARD_ASOF,
    "bars_tagged": BARS_TAGGED,
    "price_nearest_asof": PRICE_NEAREST_ASOF,
    "price_table_from_bars": PRICE_NEAREST_ASOF,
    "price_staleness": PRICE_STALENESS,
    "saved_prices_scan": SAVED_PRICES_SCAN,
    "distinct_prices": DISTINCT_PRICES,
    "conflicting_prices": CONFLICTING_PRICES,
    "priced_transactions": PRICED_TRANSACTIONS,
    "cost_report": COST_REPORT,
    "sale_cost_totals": SALE_COST_TOTALS,
    "disposal_gains": DISPOSAL_GAINS,
    "holding_dates": HOLDING_DATES,
    "asset_totals": ASSET_TOTALS,
    "declarables": DECLARABLES,
    "tax_report_from_saved_prices": DECLARABLES,
    "tax_report_from_ticks": TAX_REPORT_FROM_TICKS,
    "tax_report_from_bars": TAX_REPORT_FROM_BARS,
    "declarables_corrected": DECLARABLES_CORRECTED,
    "gains_by_sale_year": GAINS_BY_SALE_YEAR,
    "wash_sales": WASH_SALES,
    "swap_disposals": SWAP_DISPOSALS,
    "fee_costs_by_asset": FEE_COSTS_BY_ASSET,
    "unpriced_legs": UNPRICED_LEGS,
    "staking_rewards": STAKING_REWARDS,
    "staking_income_report": STAKING_REWARDS,
    "staking_totals": STAKING_TOTALS,
    "staking_income_by_month": STAKING_INCOME_BY_MONTH,
    "corrected_gains_by_year": CORRECTED_GAINS_BY_YEAR,
    "dropped_fees": DROPPED_FEES,
    "year_end_holdings": YEAR_END_HOLDINGS,
    "report_export": REPORT_EXPORT,
    "stock_reconciliation": STOCK_RECONCILIATION,
    "unlisted_asset_prices": UNLISTED_ASSET_PRICES,
    "strategy_comparison": STRATEGY_COMPARISON,
    "average_cost_gains": AVERAGE_COST_GAINS,
    "gains_by_holding_period": GAINS_BY_HOLDING_PERIOD,
    "realised_vs_unrealised": REALISED_VS_UNREALISED,
    "missing_history": MISSING_HISTORY,
    "price_table_completed": PRICE_TABLE_COMPLETED,
    "price_fetch_list": PRICE_FETCH_LIST,
    "tick_decode": TICK_DECODE,
    "tick_payload_ingest": TICK_DECODE,
}
