"""Reference SQL for DuckDB: what each query returns, stated directly over the export tables.

The export tables are registered as views under their own names
(``receipt_docs``, ``user_docs``, ``brand_docs``).  The SQL restates each
result in the plainest form -- explode, distinct, join, group -- so the
Spark plans, which are written for scale, can be checked against it.
"""

from shelfscan.functions.items import ITEM_BIGINT_FIELDS, ITEM_BOOLEAN_FIELDS, ITEM_FIELDS
from shelfscan.functions.text import US_STATE_CODES

# Lines of every document: one row per list element, with the header fields the tables inherit.
LINES_CTE = """lines AS (
  SELECT _id AS receiptId, userId, purchaseDate, unnest(rewardsReceiptItemList) AS j FROM receipt_docs
)"""

# The receipts table.
RECEIPTS_CTE = """receipts AS (
SELECT DISTINCT
  _id AS receiptId, userId,
  epoch_ms(purchaseDate) AS purchaseDate, epoch_ms(createDate) AS createdDate,
  epoch_ms(finishedDate) AS finishedDate, epoch_ms(dateScanned) AS dateScanned,
  epoch_ms(modifyDate) AS modifyDate, epoch_ms(pointsAwardedDate) AS pointsAwardedDate,
  totalSpent, pointsEarned, bonusPointsEarned, purchasedItemCount, rewardsReceiptStatus
FROM receipt_docs
WHERE len(rewardsReceiptItemList) > 0
)"""

# The purchases table (needs LINES_CTE).
PURCHASES_CTE = """purchases AS (
SELECT DISTINCT
  json_extract_string(j, '$.barcode') AS barcode, userId, receiptId, epoch_ms(purchaseDate) AS purchaseDate,
  json_extract_string(j, '$.finalPrice') AS finalPrice,
  json_extract_string(j, '$.itemPrice') AS itemPrice,
  TRY_CAST(json_extract_string(j, '$.needsFetchReview') AS BOOLEAN) AS needsFetchReview,
  json_extract_string(j, '$.partnerItemId') AS partnerItemId,
  TRY_CAST(json_extract_string(j, '$.preventTargetGapPoints') AS BOOLEAN) AS preventTargetGapPoints,
  TRY_CAST(json_extract_string(j, '$.quantityPurchased') AS BIGINT) AS quantityPurchased,
  json_extract_string(j, '$.userFlaggedBarcode') AS userFlaggedBarcode,
  TRY_CAST(json_extract_string(j, '$.userFlaggedNewItem') AS BOOLEAN) AS userFlaggedNewItem,
  json_extract_string(j, '$.userFlaggedPrice') AS userFlaggedPrice,
  TRY_CAST(json_extract_string(j, '$.userFlaggedQuantity') AS BIGINT) AS userFlaggedQuantity,
  json_extract_string(j, '$.needsFetchReviewReason') AS needsFetchReviewReason,
  json_extract_string(j, '$.pointsNotAwardedReason') AS pointsNotAwardedReason,
  json_extract_string(j, '$.userFlaggedDescription') AS userFlaggedDescription,
  json_extract_string(j, '$.originalMetaBriteBarcode') AS originalMetaBriteBarcode,
  json_extract_string(j, '$.originalMetaBriteDescription') AS originalMetaBriteDescription,
  json_extract_string(j, '$.discountedItemPrice') AS discountedItemPrice,
  TRY_CAST(json_extract_string(j, '$.originalMetaBriteQuantityPurchased') AS BIGINT) AS originalMetaBriteQuantityPurchased,
  json_extract_string(j, '$.pointsEarned') AS pointsEarned,
  json_extract_string(j, '$.targetPrice') AS targetPrice,
  json_extract_string(j, '$.originalFinalPrice') AS originalFinalPrice,
  json_extract_string(j, '$.originalMetaBriteItemPrice') AS originalMetaBriteItemPrice,
  json_extract_string(j, '$.priceAfterCoupon') AS priceAfterCoupon
FROM lines
)"""

# The items table (needs LINES_CTE).
ITEMS_CTE = """items AS (
  SELECT * FROM (
  SELECT DISTINCT
    json_extract_string(j, '$.barcode') AS barcode,
    json_extract_string(j, '$.description') AS description,
    json_extract_string(j, '$.brandCode') AS brandCode,
    json_extract_string(j, '$.originalReceiptItemText') AS originalReceiptItemText,
    json_extract_string(j, '$.itemNumber') AS itemNumber,
    TRY_CAST(json_extract_string(j, '$.competitiveProduct') AS BOOLEAN) AS competitiveProduct,
    json_extract_string(j, '$.metabriteCampaignId') AS metabriteCampaignId
  FROM lines
  ) AS all_items
  WHERE NOT (barcode IS NULL AND description IS NULL AND brandCode IS NULL AND originalReceiptItemText IS NULL
           AND itemNumber IS NULL AND competitiveProduct IS NULL AND metabriteCampaignId IS NULL)
)"""

# The rewards table, receipt by receipt.
REWARDS_CTE = """rewards AS (
SELECT DISTINCT
  json_extract_string(j, '$.barcode') AS barcode, receiptId,
  json_extract_string(j, '$.pointsPayerId') AS pointsPayerId,
  json_extract_string(j, '$.rewardsGroup') AS rewardsGroup,
  json_extract_string(j, '$.rewardsProductPartnerId') AS rewardsProductPartnerId,
  json_extract_string(j, '$.competitorRewardsGroup') AS competitorRewardsGroup
FROM lines
)"""

TABLES_CTES = f"WITH {LINES_CTE},\n{RECEIPTS_CTE},\n{PURCHASES_CTE},\n{ITEMS_CTE}"

BUILD_RECEIPTS_TABLE = f"WITH {RECEIPTS_CTE}\nSELECT * FROM receipts"

BUILD_PURCHASES_TABLE = f"WITH {LINES_CTE},\n{PURCHASES_CTE}\nSELECT * FROM purchases"

BUILD_ITEMS_TABLE = f"WITH {LINES_CTE},\n{ITEMS_CTE}\nSELECT * FROM items"

BUILD_REWARDS_TABLE = f"WITH {LINES_CTE},\n{REWARDS_CTE}\nSELECT * FROM rewards"

BUILD_USERS_TABLE = """SELECT _id AS userId, epoch_ms(createdDate) AS dateCreated, epoch_ms(lastLogin) AS lastLogin,
       active, role, signUpSource, state
FROM user_docs"""

BUILD_BRANDS_TABLE = """SELECT _id AS brandId, barcode, brandCode, category, categoryCode, cpg_id, cpg_ref, name, topBrand
FROM brand_docs"""

# Receipts and lines joined on the three keys, then to every items row of the barcode.
JOINED_CTE = """joined AS (
  SELECT r.receiptId, r.userId, r.dateScanned, r.purchaseDate, p.barcode, p.quantityPurchased, i.brandCode
  FROM receipts r
  JOIN purchases p ON r.receiptId = p.receiptId AND r.purchaseDate = p.purchaseDate AND r.userId = p.userId
  JOIN items i ON p.barcode = i.barcode
)"""

JOINED_CTES = f"{TABLES_CTES},\n{JOINED_CTE}"

PURCHASE_DETAIL = f"""{JOINED_CTES}
SELECT receiptId, userId, dateScanned, barcode, quantityPurchased, brandCode FROM joined"""

MONTHLY_BRAND_RANKING = f"""{JOINED_CTES},
units AS (
  SELECT brandCode, strftime(dateScanned, '%m-%Y') AS month, CAST(sum(quantityPurchased) AS BIGINT) AS monthly_purchase_cnt
  FROM joined
  WHERE dateScanned >= TIMESTAMP '2021-01-01' AND dateScanned < TIMESTAMP '2021-03-01'
  GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY monthly_purchase_cnt DESC NULLS LAST) AS BIGINT) AS rank
FROM units"""

TOP_BRANDS_BY_MONTH = f"""SELECT brandCode, month, monthly_purchase_cnt FROM ({MONTHLY_BRAND_RANKING}) AS ranked WHERE rank <= 5"""


def _top_brands_sql(month_expr: str) -> str:
    return f"""{JOINED_CTES},
units AS (
  SELECT brandCode, {month_expr} AS month, CAST(sum(quantityPurchased) AS BIGINT) AS monthly_purchase_cnt
  FROM joined WHERE {month_expr} IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY monthly_purchase_cnt DESC NULLS LAST) AS BIGINT) AS rank
  FROM units
)
SELECT * FROM ranked WHERE rank <= 5"""


TOP_BRANDS_ALL_MONTHS = _top_brands_sql("strftime(dateScanned, '%m-%Y')")

TOP_BRANDS_BY_PURCHASE_MONTH = _top_brands_sql("strftime(purchaseDate, '%m-%Y')")

BRAND_UNITS_BY_SCAN_MONTH = f"""{JOINED_CTES}
SELECT brandCode, strftime(dateScanned, '%Y-%m') AS scan_month,
       CAST(sum(quantityPurchased) AS BIGINT) AS units, count(*) AS lines
FROM joined GROUP BY ALL"""

BRAND_UNITS_MONTH_OVER_MONTH = f"""WITH bu AS ({BRAND_UNITS_BY_SCAN_MONTH})
SELECT a.brandCode, a.scan_month, a.units, b.units AS prev_units, a.units - b.units AS change
FROM bu a LEFT JOIN bu b
  ON a.brandCode IS NOT DISTINCT FROM b.brandCode
 AND strptime(b.scan_month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH = strptime(a.scan_month || '-01', '%Y-%m-%d')"""

BRAND_UNITS_BY_COMPANY = f"""{JOINED_CTES},
companies AS (
  SELECT DISTINCT brandCode, cpg_id FROM brand_docs WHERE brandCode IS NOT NULL AND cpg_id IS NOT NULL
)
SELECT c.cpg_id AS company_id, strftime(j.dateScanned, '%Y-%m') AS scan_month,
       CAST(sum(j.quantityPurchased) AS BIGINT) AS units, count(*) AS lines, count(DISTINCT j.brandCode) AS brands
FROM joined j LEFT JOIN companies c ON j.brandCode = c.brandCode
GROUP BY ALL"""

SCAN_MONTH_BUCKETS = f"""WITH {RECEIPTS_CTE}
SELECT receiptId, dateScanned,
  CASE WHEN dateScanned >= TIMESTAMP '2021-01-01' AND dateScanned < TIMESTAMP '2021-03-01'
       THEN strftime(dateScanned, '%m-%Y') ELSE 'N/A' END AS month
FROM receipts"""

PURCHASE_MONTHS = f"""WITH {LINES_CTE},
{PURCHASES_CTE}
SELECT barcode, userId, purchaseDate, strftime(purchaseDate, '%Y') AS year, strftime(purchaseDate, '%m') AS month
FROM purchases"""

BARCODE_COVERAGE_ALL_GROUPS = f"""WITH pm AS ({PURCHASE_MONTHS})
SELECT month, year, count(barcode) AS cnt_barcode, CAST(count_if(barcode IS NULL) AS BIGINT) AS cnt_no_barcode
FROM pm GROUP BY month, year"""

BARCODE_COVERAGE = f"""SELECT * FROM ({BARCODE_COVERAGE_ALL_GROUPS}) AS g
WHERE month IS NOT NULL AND cnt_barcode > 0 AND cnt_no_barcode > 0"""

MISSING_BARCODE_SHARE = f"""WITH pm AS ({PURCHASE_MONTHS})
SELECT count(*) AS total_lines, CAST(count_if(barcode IS NULL) AS BIGINT) AS no_barcode_lines,
       count_if(barcode IS NULL) / NULLIF(count(*), 0) AS no_barcode_share,
       count(DISTINCT CASE WHEN purchaseDate IS NOT NULL THEN year || month END) AS months_covered
FROM pm"""

# One current document per receipt: latest modifyDate, then latest export.
CURRENT_CTE = """cur AS (
  SELECT * FROM receipt_docs
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY modifyDate DESC, exported_at DESC) = 1
)"""

UPSERT_RECEIPT_VERSIONS = f"""WITH {CURRENT_CTE}
SELECT _id AS receiptId, userId,
  epoch_ms(purchaseDate) AS purchaseDate, epoch_ms(createDate) AS createdDate,
  epoch_ms(finishedDate) AS finishedDate, epoch_ms(dateScanned) AS dateScanned,
  epoch_ms(modifyDate) AS modifyDate, epoch_ms(pointsAwardedDate) AS pointsAwardedDate,
  totalSpent, pointsEarned, bonusPointsEarned, purchasedItemCount, rewardsReceiptStatus, export_batch
FROM cur"""

RECEIPT_STATUS_BY_MONTH = f"""WITH {CURRENT_CTE}
SELECT strftime(epoch_ms(dateScanned), '%Y-%m') AS scan_month, rewardsReceiptStatus, count(*) AS receipts
FROM cur GROUP BY ALL"""

# Valid decimal text: optional sign, digits, optionally a point and digits.
DECIMAL_TEXT = r"'[+-]?[0-9]+(\.[0-9]+)?'"

SPEND_BY_PURCHASE_MONTH = f"""WITH {CURRENT_CTE}
SELECT strftime(epoch_ms(purchaseDate), '%Y-%m') AS purchase_month, count(*) AS receipts,
  CAST(sum(CASE WHEN regexp_full_match(totalSpent, {DECIMAL_TEXT}) THEN CAST(totalSpent AS DECIMAL(38, 6)) END)
       AS DECIMAL(38, 2)) AS total_spent,
  CAST(count_if(totalSpent IS NOT NULL AND NOT regexp_full_match(totalSpent, {DECIMAL_TEXT})) AS BIGINT) AS unparsed
FROM cur GROUP BY ALL"""

POINTS_BY_USER = f"""WITH {CURRENT_CTE}
SELECT userId, count(*) AS receipts,
  CAST(sum(CASE WHEN regexp_full_match(pointsEarned, {DECIMAL_TEXT}) THEN CAST(pointsEarned AS DECIMAL(38, 6)) END)
       AS DECIMAL(38, 2)) AS points_earned,
  CAST(sum(bonusPointsEarned) AS BIGINT) AS bonus_points
FROM cur WHERE userId IS NOT NULL GROUP BY userId"""

RECEIPT_SETTLEMENT_TIMES = f"""WITH {CURRENT_CTE},
kept AS (
  SELECT rewardsReceiptStatus, strftime(epoch_ms(dateScanned), '%Y-%m') AS scan_month,
         (finishedDate - dateScanned) / 3600000.0 AS h
  FROM cur WHERE rewardsReceiptStatus IN ('FINISHED', 'REJECTED') AND finishedDate IS NOT NULL
)
SELECT rewardsReceiptStatus, scan_month, count(*) AS receipts, avg(h) AS avg_hours, max(h) AS max_hours,
       CAST(count_if(h < 0) AS BIGINT) AS negative
FROM kept GROUP BY ALL"""

# Per current receipt and line: the line's barcode and quantity.
CURRENT_LINES_CTE = """cur_lines AS (
  SELECT _id, json_extract_string(j, '$.barcode') AS barcode,
         TRY_CAST(json_extract_string(j, '$.quantityPurchased') AS BIGINT) AS q
  FROM (SELECT _id, unnest(rewardsReceiptItemList) AS j FROM cur) AS x
)"""

RECEIPT_LINE_SUMMARY = f"""WITH {CURRENT_CTE},
{CURRENT_LINES_CTE},
per AS (
  SELECT _id, CAST(coalesce(sum(q), 0) AS BIGINT) AS units, CAST(count_if(barcode IS NULL) AS BIGINT) AS nb,
         count(DISTINCT barcode) AS bc
  FROM cur_lines GROUP BY _id
)
SELECT c._id AS receiptId, c.userId, CAST(coalesce(len(c.rewardsReceiptItemList), 0) AS BIGINT) AS lines,
       coalesce(p.units, 0) AS units, coalesce(p.nb, 0) AS no_barcode_lines, coalesce(p.bc, 0) AS barcodes
FROM cur c LEFT JOIN per p ON c._id = p._id"""

ITEM_COUNT_MISMATCH = f"""WITH {CURRENT_CTE},
{CURRENT_LINES_CTE},
per AS (SELECT _id, CAST(coalesce(sum(q), 0) AS BIGINT) AS line_units FROM cur_lines GROUP BY _id)
SELECT c._id AS receiptId, c.purchasedItemCount, p.line_units, CAST(len(c.rewardsReceiptItemList) AS INTEGER) AS lines
FROM cur c JOIN per p ON c._id = p._id
WHERE len(c.rewardsReceiptItemList) > 0 AND c.purchasedItemCount IS NOT NULL
  AND c.purchasedItemCount <> p.line_units"""

USER_MONTHLY_ACTIVITY = f"""WITH {CURRENT_CTE},
{CURRENT_LINES_CTE},
per AS (SELECT _id, CAST(coalesce(sum(q), 0) AS BIGINT) AS u FROM cur_lines GROUP BY _id)
SELECT c.userId, strftime(epoch_ms(c.dateScanned), '%Y-%m') AS scan_month, count(*) AS receipts,
       CAST(sum(coalesce(p.u, 0)) AS BIGINT) AS units
FROM cur c LEFT JOIN per p ON c._id = p._id
WHERE c.userId IS NOT NULL GROUP BY ALL"""

BRAND_PAIRS_IN_RECEIPTS = f"""WITH {CURRENT_CTE},
rb AS (
  SELECT DISTINCT _id, userId, json_extract_string(j, '$.brandCode') AS brand
  FROM (SELECT _id, userId, unnest(rewardsReceiptItemList) AS j FROM cur) AS x
  WHERE json_extract_string(j, '$.brandCode') IS NOT NULL AND json_extract_string(j, '$.brandCode') <> ''
)
SELECT a.brand AS brand_a, b.brand AS brand_b, count(*) AS receipts, count(DISTINCT a.userId) AS users
FROM rb a JOIN rb b ON a._id = b._id AND a.brand < b.brand
GROUP BY ALL HAVING count(*) >= 5"""

USER_SCAN_SUMMARY = f"""WITH {CURRENT_CTE},
s AS (
  SELECT userId, dateScanned,
         dateScanned - lag(dateScanned) OVER (PARTITION BY userId ORDER BY dateScanned) AS gap
  FROM cur WHERE userId IS NOT NULL
)
SELECT s.userId, epoch_ms(min(dateScanned)) AS first_scan, epoch_ms(max(dateScanned)) AS last_scan,
       count(*) AS receipts, count(DISTINCT strftime(epoch_ms(dateScanned), '%Y-%m')) AS active_months,
       coalesce(max(gap), 0) / 86400000.0 AS max_gap_days,
       s.userId IN (SELECT _id FROM user_docs) AS known_user
FROM s GROUP BY s.userId"""

FLATTEN_RECEIPT_HEADERS = """SELECT * EXCLUDE (rewardsReceiptItemList) FROM receipt_docs"""

RECEIPTS_WITHOUT_LINES = """SELECT _id AS receiptId, count(*) AS documents,
       CAST(count_if(rewardsReceiptItemList IS NULL) AS BIGINT) AS null_lists
FROM receipt_docs GROUP BY _id
HAVING NOT bool_or(coalesce(len(rewardsReceiptItemList), 0) > 0)"""

ORPHAN_RECEIPT_USERS = """SELECT userId, count(DISTINCT _id) AS receipts
FROM receipt_docs
WHERE userId IS NOT NULL AND userId NOT IN (SELECT _id FROM user_docs)
GROUP BY userId"""

DUPLICATE_USER_DOCS = """SELECT _id AS userId, count(*) AS copies,
       count(DISTINCT (_id, active, createdDate, lastLogin, role, signUpSource, state)) AS versions
FROM user_docs GROUP BY _id HAVING count(*) >= 2"""

VALIDATE_RECEIPT_DOCS = f"""WITH flags AS (
  SELECT _id, 'no_user' AS rule FROM receipt_docs WHERE userId IS NULL
  UNION ALL SELECT _id, 'no_purchase_date' FROM receipt_docs WHERE purchaseDate IS NULL
  UNION ALL SELECT _id, 'no_lines' FROM receipt_docs WHERE coalesce(len(rewardsReceiptItemList), 0) = 0
  UNION ALL SELECT _id, 'bad_total' FROM receipt_docs
    WHERE totalSpent IS NOT NULL AND NOT regexp_full_match(totalSpent, {DECIMAL_TEXT})
  UNION ALL SELECT _id, 'bad_line_price' FROM receipt_docs
    WHERE len(list_filter(rewardsReceiptItemList, lambda x: json_extract_string(x, '$.finalPrice') IS NOT NULL
          AND NOT regexp_full_match(json_extract_string(x, '$.finalPrice'), {DECIMAL_TEXT}))) > 0
)
SELECT _id AS receiptId, rule, count(*) AS documents FROM flags GROUP BY ALL"""

BARCODE_VARIANTS = f"""WITH {LINES_CTE},
{ITEMS_CTE}
SELECT barcode, count(*) AS variants, count(DISTINCT brandCode) AS brand_codes,
       count(DISTINCT description) AS descriptions
FROM items WHERE barcode IS NOT NULL GROUP BY barcode HAVING count(*) >= 2"""

UNKNOWN_BRAND_CODES = f"""WITH {LINES_CTE},
{ITEMS_CTE}
SELECT brandCode, count(*) AS items,
       upper(trim(brandCode)) IN (SELECT upper(trim(brandCode)) FROM brand_docs WHERE brandCode IS NOT NULL)
         AS near_match
FROM items
WHERE brandCode IS NOT NULL
  AND brandCode NOT IN (SELECT brandCode FROM brand_docs WHERE brandCode IS NOT NULL)
GROUP BY brandCode"""

LINE_BRAND_FANOUT = f"""WITH {LINES_CTE},
{PURCHASES_CTE},
{ITEMS_CTE},
l AS (SELECT barcode, count(*) AS lines FROM purchases WHERE barcode IS NOT NULL GROUP BY barcode),
i AS (SELECT barcode, count(*) AS item_rows, count(DISTINCT brandCode) AS brand_codes FROM items GROUP BY barcode)
SELECT l.barcode, l.lines, coalesce(i.item_rows, 0) AS item_rows, l.lines * coalesce(i.item_rows, 0) AS joined_rows,
       coalesce(i.brand_codes, 0) AS brand_codes
FROM l LEFT JOIN i ON l.barcode = i.barcode"""

BRAND_CODE_BACKFILL = f"""WITH {LINES_CTE},
{ITEMS_CTE},
single AS (
  SELECT barcode, max(brandCode) AS code FROM items
  WHERE barcode IS NOT NULL AND brandCode IS NOT NULL
  GROUP BY barcode HAVING count(DISTINCT brandCode) = 1
)
SELECT i.*, coalesce(i.brandCode, s.code) AS filled_brandCode, (i.brandCode IS NULL AND s.code IS NOT NULL) AS filled
FROM items i LEFT JOIN single s ON i.barcode = s.barcode"""

ITEMS_WITH_BRANDS = f"""WITH {LINES_CTE},
{ITEMS_CTE},
b AS (SELECT DISTINCT * FROM brand_docs)
SELECT i.*, b._id AS brandId, b.name AS brand_name, b.category, b.topBrand
FROM items i LEFT JOIN b ON i.brandCode = b.brandCode"""

REWARDS_PARTNER_SUMMARY = f"""WITH {LINES_CTE},
{REWARDS_CTE}
SELECT pointsPayerId, rewardsGroup, count(*) AS rows, count(DISTINCT receiptId) AS receipts,
       count(DISTINCT barcode) AS barcodes
FROM rewards GROUP BY ALL"""

DUPLICATE_RECEIPT_DOCS = """WITH d AS (SELECT * EXCLUDE (export_batch, exported_at), export_batch FROM receipt_docs)
SELECT _id AS receiptId, count(*) AS copies,
       count(DISTINCT (bonusPointsEarned, bonusPointsEarnedReason, createDate, dateScanned, finishedDate, modifyDate,
                       pointsAwardedDate, pointsEarned, purchaseDate, purchasedItemCount, rewardsReceiptItemList,
                       rewardsReceiptStatus, totalSpent, userId)) AS versions,
       count(DISTINCT export_batch) AS batches
FROM d GROUP BY _id HAVING count(*) >= 2"""


def _field(name: str) -> str:
    raw = f"json_extract_string(j, '$.{name}')"
    if name in ITEM_BIGINT_FIELDS:
        return f"TRY_CAST({raw} AS BIGINT) AS {name}"
    if name in ITEM_BOOLEAN_FIELDS:
        return f"TRY_CAST({raw} AS BOOLEAN) AS {name}"
    return f"{raw} AS {name}"


BARCODE_COVERAGE_BY_BRAND = f"""WITH {LINES_CTE},
distinct_lines AS (
  SELECT DISTINCT receiptId, userId, purchaseDate, {", ".join(_field(f) for f in ITEM_FIELDS)}
  FROM lines
)
SELECT brandCode, count(*) AS lines, CAST(count_if(barcode IS NULL) AS BIGINT) AS no_barcode_lines,
       count_if(barcode IS NULL) / count(*) AS no_barcode_share
FROM distinct_lines GROUP BY brandCode"""

MATERIALIZE_REPORT_TABLES = f"""{TABLES_CTES}
SELECT 'items' AS table_name, true AS written, (SELECT count(*) FROM items) AS row_count
UNION ALL SELECT 'receipts', true, (SELECT count(*) FROM receipts)
UNION ALL SELECT 'purchases', true, (SELECT count(*) FROM purchases)"""

# Users, one row per id (rows equal in _id are copies).
DEDUPE_USER_DOCS = f"SELECT DISTINCT * FROM ({BUILD_USERS_TABLE}) AS users"

# Full US state and District of Columbia names, upper-cased, with their postal codes.
STATE_NAMES_CTE = "state_names(name, code) AS (VALUES " + ", ".join(
    f"('{name}', '{code}')" for name, code in US_STATE_CODES.items()
) + ")"

USERS_BY_STATE = f"""WITH {CURRENT_CTE},
{STATE_NAMES_CTE},
users AS ({DEDUPE_USER_DOCS}),
scanners AS (SELECT DISTINCT userId FROM cur WHERE userId IS NOT NULL),
coded AS (
  SELECT u.*, upper(trim(u.state)) AS up,
         u.userId IN (SELECT userId FROM scanners) AS scans
  FROM users u
)
SELECT NULLIF(coalesce(n.code, c.up), '') AS state_code, count(*) AS users,
       CAST(count_if(c.active) AS BIGINT) AS active_users, CAST(count_if(c.scans) AS BIGINT) AS scanning_users
FROM coded c LEFT JOIN state_names n ON regexp_replace(c.up, '\\s+', ' ', 'g') = n.name
GROUP BY ALL"""

USER_SIGNUP_COHORTS = f"""WITH {CURRENT_CTE},
users AS ({DEDUPE_USER_DOCS}),
u AS (SELECT userId, strftime(dateCreated, '%Y-%m') AS cohort_month,
             year(dateCreated) * 12 + month(dateCreated) - 1 AS cm FROM users),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM u GROUP BY cohort_month),
active AS (
  SELECT DISTINCT u.userId, u.cohort_month,
         CAST(year(epoch_ms(c.dateScanned)) * 12 + month(epoch_ms(c.dateScanned)) - 1 - u.cm AS INTEGER) AS months_after
  FROM cur c JOIN u ON c.userId = u.userId
)
SELECT a.cohort_month, a.months_after, s.cohort_size, count(*) AS active_users
FROM active a JOIN sizes s ON a.cohort_month = s.cohort_month
WHERE a.months_after >= 0
GROUP BY ALL"""

LATE_RECEIPTS = """WITH per_batch AS (SELECT export_batch, max(dateScanned) AS m FROM receipt_docs GROUP BY export_batch),
before AS (
  SELECT export_batch,
         max(m) OVER (ORDER BY export_batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM per_batch
)
SELECT d.export_batch, count(*) AS documents,
       CAST(count_if(coalesce(d.dateScanned < b.prev - 7 * 86400000, false)) AS BIGINT) AS late_documents
FROM receipt_docs d JOIN before b ON d.export_batch = b.export_batch
GROUP BY d.export_batch"""

SCAN_SESSIONS = """WITH first_scan AS (
  SELECT _id, min((dateScanned, userId IS NULL, -modifyDate, userId)) AS s FROM receipt_docs GROUP BY _id
),
scans AS (SELECT s[4] AS userId, s[1] AS ts FROM first_scan WHERE s[4] IS NOT NULL),
flagged AS (
  SELECT userId, ts,
         CASE WHEN lag(ts) OVER (PARTITION BY userId ORDER BY ts) IS NULL
                OR ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) > 1800000 THEN 1 ELSE 0 END AS starts
  FROM scans
),
numbered AS (
  SELECT userId, ts,
         sum(starts) OVER (PARTITION BY userId ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k
  FROM flagged
)
SELECT userId, epoch_ms(min(ts)) AS session_start, epoch_ms(max(ts)) AS session_end, count(*) AS receipts
FROM numbered GROUP BY userId, k"""

RESTATED_MONTHLY_SPEND = f"""WITH moments AS (
  SELECT unnest(generate_series(
    date_trunc('month', min(exported_at)) + INTERVAL 1 MONTH,
    date_trunc('month', max(exported_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS as_of
  FROM receipt_docs
),
known AS (
  SELECT as_of, r.*, row_number() OVER (PARTITION BY as_of, _id ORDER BY modifyDate DESC, exported_at DESC) AS k
  FROM moments JOIN receipt_docs r ON r.exported_at < as_of
)
SELECT CAST(as_of AS DATE) AS as_of, strftime(epoch_ms(dateScanned), '%Y-%m') AS scan_month, count(*) AS receipts,
  count_if(rewardsReceiptStatus IN ('FINISHED', 'REJECTED')) AS settled,
  CAST(sum(CASE WHEN regexp_full_match(totalSpent, {DECIMAL_TEXT}) THEN CAST(totalSpent AS DECIMAL(38, 6)) END)
       AS DECIMAL(38, 2)) AS total_spent
FROM known WHERE k = 1 GROUP BY ALL"""

USER_POINTS_LEDGER = f"""WITH {CURRENT_CTE},
awards AS (
  SELECT userId, pointsAwardedDate AS ms, _id, CAST(CAST(pointsEarned AS DECIMAL(38, 6)) AS DECIMAL(38, 2)) AS points
  FROM cur
  WHERE userId IS NOT NULL AND pointsAwardedDate IS NOT NULL AND regexp_full_match(pointsEarned, {DECIMAL_TEXT})
)
SELECT userId, row_number() OVER so_far AS entry, epoch_ms(ms) AS awarded_at, _id AS receiptId, points,
  sum(points) OVER so_far AS balance
FROM awards WINDOW so_far AS (PARTITION BY userId ORDER BY ms, _id ROWS UNBOUNDED PRECEDING)"""

# Every query with a reference statement, by query name.
REFERENCE_SQL = {
    "restated_monthly_spend": RESTATED_MONTHLY_SPEND,
    "user_points_ledger": USER_POINTS_LEDGER,
    "build_receipts_table": BUILD_RECEIPTS_TABLE,
    "build_purchases_table": BUILD_PURCHASES_TABLE,
    "build_items_table": BUILD_ITEMS_TABLE,
    "build_rewards_table": BUILD_REWARDS_TABLE,
    "build_users_table": BUILD_USERS_TABLE,
    "build_brands_table": BUILD_BRANDS_TABLE,
    "purchase_detail": PURCHASE_DETAIL,
    "monthly_brand_ranking": MONTHLY_BRAND_RANKING,
    "top_brands_by_month": TOP_BRANDS_BY_MONTH,
    "top_brands_from_stored_tables": TOP_BRANDS_BY_MONTH,
    "top_brands_all_months": TOP_BRANDS_ALL_MONTHS,
    "top_brands_by_purchase_month": TOP_BRANDS_BY_PURCHASE_MONTH,
    "brand_units_by_scan_month": BRAND_UNITS_BY_SCAN_MONTH,
    "brand_units_month_over_month": BRAND_UNITS_MONTH_OVER_MONTH,
    "brand_units_by_company": BRAND_UNITS_BY_COMPANY,
    "scan_month_buckets": SCAN_MONTH_BUCKETS,
    "purchase_months": PURCHASE_MONTHS,
    "barcode_coverage": BARCODE_COVERAGE,
    "barcode_coverage_all_groups": BARCODE_COVERAGE_ALL_GROUPS,
    "missing_barcode_share": MISSING_BARCODE_SHARE,
    "upsert_receipt_versions": UPSERT_RECEIPT_VERSIONS,
    "receipt_status_by_month": RECEIPT_STATUS_BY_MONTH,
    "spend_by_purchase_month": SPEND_BY_PURCHASE_MONTH,
    "points_by_user": POINTS_BY_USER,
    "receipt_settlement_times": RECEIPT_SETTLEMENT_TIMES,
    "receipt_line_summary": RECEIPT_LINE_SUMMARY,
    "item_count_mismatch": ITEM_COUNT_MISMATCH,
    "user_monthly_activity": USER_MONTHLY_ACTIVITY,
    "brand_pairs_in_receipts": BRAND_PAIRS_IN_RECEIPTS,
    "user_scan_summary": USER_SCAN_SUMMARY,
    "flatten_receipt_headers": FLATTEN_RECEIPT_HEADERS,
    "receipts_without_lines": RECEIPTS_WITHOUT_LINES,
    "orphan_receipt_users": ORPHAN_RECEIPT_USERS,
    "duplicate_user_docs": DUPLICATE_USER_DOCS,
    "validate_receipt_docs": VALIDATE_RECEIPT_DOCS,
    "barcode_variants": BARCODE_VARIANTS,
    "unknown_brand_codes": UNKNOWN_BRAND_CODES,
    "line_brand_fanout": LINE_BRAND_FANOUT,
    "brand_code_backfill": BRAND_CODE_BACKFILL,
    "items_with_brands": ITEMS_WITH_BRANDS,
    "rewards_partner_summary": REWARDS_PARTNER_SUMMARY,
    "duplicate_receipt_docs": DUPLICATE_RECEIPT_DOCS,
    "barcode_coverage_by_brand": BARCODE_COVERAGE_BY_BRAND,
    "materialize_report_tables": MATERIALIZE_REPORT_TABLES,
    "run_receipt_reports": TOP_BRANDS_BY_MONTH,
    "dedupe_user_docs": DEDUPE_USER_DOCS,
    "users_by_state": USERS_BY_STATE,
    "user_signup_cohorts": USER_SIGNUP_COHORTS,
}

