"""Reference SQL (DuckDB dialect) stating what the listing snapshot and field parsers return.

Each constant is a complete query over the raw ``listings`` table; entrance
buckets are stated as of 2024-01-01, the jobs' default date.  The tests run
them in DuckDB and compare with the Spark jobs.
"""


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


_DIGIT_RUNS = "regexp_extract_all(floor_out_of, '[0-9]+')"
_ZERO_FLOOR = "('קומת קרקע', 'קומת מרתף')"

_NO_WORDS = ["FALSE", "אין", "no", "False", "לא"]
_YES_WORDS = ["יש", "yes", "TRUE", "True", "כן"]

AMENITIES = [
    "has_elevator",
    "has_parking",
    "has_bars",
    "has_storage",
    "has_air_condition",
    "has_balcony",
    "has_mamad",
    "handicap_friendly",
]


def _flag(col: str) -> str:
    no = " OR ".join(f"contains({col}, '{w}')" for w in _NO_WORDS)
    yes = " OR ".join(f"contains({col}, '{w}')" for w in _YES_WORDS)
    return f"CAST(CASE WHEN {no} THEN 0 WHEN {yes} THEN 1 END AS INTEGER)"


SNAPSHOT_CTE = """
snapshot AS (
  SELECT DISTINCT ON (listing_id) * FROM listings ORDER BY listing_id, scraped_at DESC
)"""

_FLOOR = f"""CAST(CASE WHEN floor_out_of IS NULL THEN NULL WHEN floor_out_of IN {_ZERO_FLOOR} THEN 0
  ELSE TRY_CAST({_DIGIT_RUNS}[1] AS INTEGER) END AS INTEGER)"""
_TOTAL_FLOORS = f"""CAST(CASE WHEN floor_out_of IS NULL THEN NULL WHEN floor_out_of IN {_ZERO_FLOOR} THEN 0
  WHEN len({_DIGIT_RUNS}) >= 2 THEN TRY_CAST({_DIGIT_RUNS}[2] AS INTEGER)
  WHEN len({_DIGIT_RUNS}) = 1 THEN 0 END AS INTEGER)"""
_STREET = (
    "CASE WHEN street IS NULL THEN NULL ELSE "
    + _trim("translate(regexp_extract(street, '^([^0-9,]*)', 1), ',\"!?/״', '')")
    + " END"
)
_DISTRICT = "regexp_replace(city_area, '^[^,]*,', '')"
_PRICE = (
    "CASE WHEN price IS NULL OR price = 'בנה ביתך' THEN NULL "
    "ELSE TRY_CAST(NULLIF(regexp_replace(price, '[^0-9]', '', 'g'), '') AS BIGINT) END"
)
_ROOMS = "TRY_CAST(NULLIF(regexp_extract(room_number, '[0-9.]+'), '') AS DOUBLE)"
_AREA = (
    "coalesce(TRY_CAST(NULLIF(regexp_extract(area, '[0-9]+.[0-9]'), '') AS DOUBLE), "
    "TRY_CAST(NULLIF(regexp_replace(area, '[^0-9]', '', 'g'), '') AS DOUBLE))"
)
_IMAGES = (
    f"CASE WHEN regexp_full_match({_trim('num_of_images')}, '[0-9]+') "
    f"THEN TRY_CAST({_trim('num_of_images')} AS INTEGER) END"
)
_ENTRANCE_DATE = (
    "CASE WHEN regexp_full_match(entrance_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN "
    "TRY_CAST(split_part(entrance_date, '/', 3) || '-' || lpad(split_part(entrance_date, '/', 2), 2, '0') || '-' "
    "|| lpad(split_part(entrance_date, '/', 1), 2, '0') AS DATE) END"
)
_ENTRANCE = f"""CASE WHEN entrance_date IS NULL OR entrance_date IN ('מיידי', 'לא צויין') THEN 'not_defined'
  WHEN contains(entrance_date, 'גמיש') THEN 'flexible'
  WHEN ({_ENTRANCE_DATE}) IS NULL THEN NULL
  WHEN ({_ENTRANCE_DATE}) - DATE '2024-01-01' <= 182 THEN 'less_than_6 months'
  WHEN ({_ENTRANCE_DATE}) - DATE '2024-01-01' >= 365 THEN 'above_year'
  ELSE 'months_6_12' END"""

SNAPSHOT_SQL = f"WITH {SNAPSHOT_CTE}\nSELECT * FROM snapshot"

FLOOR_FIELDS_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT listing_id, {_FLOOR} AS floor, {_TOTAL_FLOORS} AS total_floors FROM snapshot"""

LOCATION_FIELDS_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT listing_id, {_trim('city')} AS city, {_STREET} AS street, {_DISTRICT} AS district FROM snapshot"""

NUMERIC_FIELDS_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT listing_id, {_PRICE} AS price, {_ROOMS} AS room_number, {_AREA} AS area, {_IMAGES} AS num_of_images
FROM snapshot"""

AMENITY_FLAGS_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT listing_id, {", ".join(f"{_flag(c)} AS {c}" for c in AMENITIES)} FROM snapshot"""

ENTRANCE_BUCKET_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT listing_id, {_ENTRANCE} AS entrance_bucket FROM snapshot"""

CLEAN_FIELDS_SQL = f"""WITH {SNAPSHOT_CTE},
typed AS (
  SELECT listing_id, scraped_at, {_trim('city')} AS city, coalesce({_trim('type')}, 'unknown') AS type,
         {_STREET} AS street, {_DISTRICT} AS district, {_PRICE} AS price, {_ROOMS} AS room_number,
         {_AREA} AS area, {_FLOOR} AS floor, {_TOTAL_FLOORS} AS total_floors,
         {", ".join(f"{_flag(c)} AS {c}" for c in AMENITIES)},
         {_ENTRANCE} AS entrance_bucket,
         CASE WHEN condition = 'חדש' THEN 'משופץ' WHEN condition = 'FALSE' THEN 'לא צויין' ELSE condition END AS condition,
         furniture, {_IMAGES} AS num_of_images, translate(description, ',"!?/״', '') AS description
  FROM snapshot
)
SELECT * FROM typed
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in AMENITIES)} AND price IS NOT NULL AND street IS NOT NULL"""


# ---------------------------------------------------------------- the preparation chain
#
# The neighbour steps are stated by brute force (every query against every
# donor), which is the definition the Spark jobs must reproduce exactly.

_ORDER = "ORDER BY scraped_at, listing_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

CHAIN_CTE = f"""{SNAPSHOT_CTE},
typed AS (
  SELECT listing_id, scraped_at, {_trim('city')} AS city, coalesce({_trim('type')}, 'unknown') AS type,
         {_STREET} AS street, {_PRICE} AS price, {_ROOMS} AS room_number, {_AREA} AS area, {_FLOOR} AS floor,
         {", ".join(f"{_flag(c)} AS {c}" for c in AMENITIES)},
         CASE WHEN condition = 'חדש' THEN 'משופץ' WHEN condition = 'FALSE' THEN 'לא צויין' ELSE condition END AS condition,
         furniture, {_IMAGES} AS num_of_images
  FROM snapshot
),
clean AS (
  SELECT * FROM typed
  WHERE {" AND ".join(f"{c} IS NOT NULL" for c in AMENITIES)} AND price IS NOT NULL AND street IS NOT NULL
),
g_floor AS (
  SELECT city, type, avg(floor) AS m FROM clean
  WHERE floor IS NOT NULL AND city IS NOT NULL AND type IS NOT NULL GROUP BY city, type
),
g_images AS (
  SELECT city, type, room_number, avg(num_of_images) AS m FROM clean
  WHERE num_of_images IS NOT NULL AND city IS NOT NULL AND type IS NOT NULL AND room_number IS NOT NULL
  GROUP BY city, type, room_number
),
g_area AS (
  SELECT city, type, avg(area) AS m FROM clean
  WHERE area IS NOT NULL AND city IS NOT NULL AND type IS NOT NULL GROUP BY city, type
),
step AS (
  SELECT c.*,
         coalesce(c.floor, CAST(trunc(gf.m) AS INTEGER)) AS floor_g,
         coalesce(c.num_of_images, CAST(trunc(gi.m) AS INTEGER)) AS images_g,
         coalesce(c.area, ga.m) AS area_g
  FROM clean c
  LEFT JOIN g_floor gf ON c.city = gf.city AND c.type = gf.type
  LEFT JOIN g_images gi ON c.city = gi.city AND c.type = gi.type AND c.room_number = gi.room_number
  LEFT JOIN g_area ga ON c.city = ga.city AND c.type = ga.type
),
filled AS (
  SELECT * FROM (
    SELECT listing_id, scraped_at, city, type, street, price, room_number, condition, furniture,
           {", ".join(AMENITIES)},
           CAST(last_value(floor_g IGNORE NULLS) OVER ({_ORDER}) AS INTEGER) AS floor,
           CAST(last_value(images_g IGNORE NULLS) OVER ({_ORDER}) AS INTEGER) AS num_of_images,
           area_g AS area
    FROM step
  ) WHERE area IS NOT NULL
),
range_ AS (SELECT min(price) AS lo, max(price) AS hi FROM filled WHERE condition IS NOT NULL),
scaled AS (
  SELECT f.listing_id, f.condition,
         CASE WHEN r.hi > r.lo THEN CAST(f.price - r.lo AS DOUBLE) / CAST(r.hi - r.lo AS DOUBLE) ELSE 0.0 END AS s
  FROM filled f, range_ r
),
near15 AS (
  SELECT * FROM (
    SELECT q.listing_id AS qid, l.condition AS lc,
           row_number() OVER (PARTITION BY q.listing_id ORDER BY abs(q.s - l.s), l.listing_id) AS rn
    FROM scaled q JOIN scaled l ON q.condition IS NULL AND l.condition IS NOT NULL
  ) WHERE rn <= 15
),
vote AS (
  SELECT qid, lc FROM (
    SELECT qid, lc, row_number() OVER (PARTITION BY qid ORDER BY count(*) DESC, lc) AS rn
    FROM near15 GROUP BY qid, lc
  ) WHERE rn = 1
),
knn_fill AS (
  SELECT s.listing_id, coalesce(s.condition, v.lc) AS condition, (s.condition IS NULL AND v.lc IS NOT NULL) AS imputed
  FROM scaled s LEFT JOIN vote v ON s.listing_id = v.qid
),
categories AS (
  SELECT k.listing_id,
         CASE WHEN k.condition IS NOT NULL THEN CAST(k.condition = 'שמור' AS INTEGER) END AS cond_save,
         CASE WHEN k.condition IS NOT NULL THEN CAST(k.condition = 'משופץ' AS INTEGER) END AS cond_renovation,
         CASE WHEN k.condition IS NOT NULL THEN CAST(k.condition = 'לא צויין' AS INTEGER) END AS cond_not_mentioned,
         CASE WHEN k.condition IS NOT NULL THEN CAST(k.condition = 'ישן' AS INTEGER) END AS cond_old,
         CASE WHEN k.condition IS NOT NULL THEN CAST(k.condition = 'דרוש שיפוץ' AS INTEGER) END AS cond_requires_renovation,
         CASE f.furniture WHEN 'אין' THEN 0 WHEN 'לא צויין' THEN 1 WHEN 'חלקי' THEN 2 WHEN 'מלא' THEN 3 END AS furniture_encoded
  FROM knn_fill k JOIN filled f USING (listing_id)
),
with_city AS (SELECT * FROM filled WHERE city IS NOT NULL),
m_city AS (SELECT city, avg(price) AS gm FROM with_city GROUP BY city),
m_type AS (SELECT type, avg(price) AS gm FROM with_city GROUP BY type),
m_street AS (SELECT street, city, avg(price) AS gm FROM with_city GROUP BY street, city),
ratios AS (
  SELECT w.listing_id,
         mc.gm / (SELECT avg(gm) FROM m_city) AS city_avg,
         mt.gm / (SELECT avg(gm) FROM m_type) AS type_avg,
         ms.gm / (SELECT avg(gm) FROM m_street) AS street_avg
  FROM with_city w
  JOIN m_city mc ON w.city = mc.city
  JOIN m_type mt ON w.type = mt.type
  JOIN m_street ms ON w.street = ms.street AND w.city = ms.city
)"""


def _room_impute_cte(source: str) -> str:
    """Brute-force 3-NN room imputation over the rows of ``source``, codes counted over them."""
    return f"""
codes_city AS (SELECT city, CAST(row_number() OVER (ORDER BY city) - 1 AS INTEGER) AS city_code
               FROM (SELECT DISTINCT city FROM {source} WHERE city IS NOT NULL)),
codes_type AS (SELECT type, CAST(row_number() OVER (ORDER BY type) - 1 AS INTEGER) AS type_code
               FROM (SELECT DISTINCT type FROM {source} WHERE type IS NOT NULL)),
coded AS (
  SELECT s.listing_id, s.area, s.room_number, coalesce(cc.city_code, -1) AS city_code, coalesce(ct.type_code, -1) AS type_code
  FROM {source} s LEFT JOIN codes_city cc ON s.city = cc.city LEFT JOIN codes_type ct ON s.type = ct.type
),
near3 AS (
  SELECT * FROM (
    SELECT q.listing_id AS qid, d.room_number AS r,
           row_number() OVER (PARTITION BY q.listing_id ORDER BY
             sqrt((q.area - d.area) * (q.area - d.area) + CAST((q.city_code - d.city_code) * (q.city_code - d.city_code) AS DOUBLE)
                  + CAST((q.type_code - d.type_code) * (q.type_code - d.type_code) AS DOUBLE)), d.listing_id) AS rn
    FROM coded q JOIN coded d ON q.room_number IS NULL AND d.room_number IS NOT NULL
  ) WHERE rn <= 3
),
imputed AS (
  SELECT c.listing_id, c.city_code, c.type_code, coalesce(c.room_number, n.m) AS room_number,
         (c.room_number IS NULL AND n.m IS NOT NULL) AS imputed
  FROM coded c LEFT JOIN (SELECT qid, avg(r) AS m FROM near3 GROUP BY qid) n ON c.listing_id = n.qid
)"""


GROUP_MEAN_FILL_SQL = f"WITH {CHAIN_CTE}\nSELECT listing_id, city, type, floor, num_of_images, area FROM filled"

CONDITION_KNN_FILL_SQL = f"WITH {CHAIN_CTE}\nSELECT * FROM knn_fill"

CATEGORY_ENCODING_SQL = f"WITH {CHAIN_CTE}\nSELECT * FROM categories"

TARGET_ENCODING_SQL = f"WITH {CHAIN_CTE}\nSELECT * FROM ratios"

ROOM_KNN_IMPUTE_SQL = f"WITH {CHAIN_CTE},{_room_impute_cte('filled')}\nSELECT * FROM imputed"

LISTING_FEATURES_SQL = f"""WITH {CHAIN_CTE},
remaining AS (SELECT f.* FROM filled f JOIN ratios USING (listing_id)),{_room_impute_cte('remaining')},
area_range AS (SELECT min(area) AS lo, max(area) AS hi FROM remaining)
SELECT r.listing_id, r.floor, c.cond_old AS old, c.cond_save AS save, c.cond_not_mentioned AS not_mentioned,
       c.cond_renovation AS renovation, c.furniture_encoded, i.room_number,
       CASE WHEN a.hi = a.lo THEN 0.0 ELSE (r.area - a.lo) / (a.hi - a.lo) END AS area_val,
       t.city_avg, t.type_avg, t.street_avg, r.num_of_images, r.has_parking, r.has_bars, r.has_air_condition,
       r.has_balcony, r.has_mamad, r.price
FROM remaining r
JOIN categories c USING (listing_id)
JOIN ratios t USING (listing_id)
JOIN imputed i USING (listing_id)
CROSS JOIN area_range a"""

#: Every run of scrapes with one price; copies of a scrape count once.
PRICE_HISTORY_SQL = f"""WITH scrapes AS (
  SELECT listing_id, scraped_at, max({_PRICE}) AS price FROM listings GROUP BY listing_id, scraped_at
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at)
            - row_number() OVER (PARTITION BY listing_id, price ORDER BY scraped_at) AS run
  FROM scrapes
),
periods AS (
  SELECT listing_id, price, min(scraped_at) AS valid_from, count(*) AS scrapes
  FROM numbered GROUP BY listing_id, price, run
)
SELECT listing_id, CAST(row_number() OVER t AS INTEGER) AS period_no, price, valid_from,
       lead(valid_from) OVER t AS valid_to, scrapes, price - lag(price) OVER t AS change
FROM periods WINDOW t AS (PARTITION BY listing_id ORDER BY valid_from)"""
