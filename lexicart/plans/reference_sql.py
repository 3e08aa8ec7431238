"""Reference SQL (DuckDB dialect) stating what the flat queries return.

Each constant is a single statement over views named like the input tables.
Tests run them in DuckDB over the same Parquet files and compare the
results with the Spark jobs, so the SQL is written from the job
definitions, not from the Spark code.
"""

# Sale day: month-first M/d/yy text, year 20yy; impossible days are null.
_SALE_DAY = (
    "CASE WHEN regexp_full_match(date, '\\d{1,2}/\\d{1,2}/\\d{2}') THEN "
    "try_strptime('20' || split_part(date, '/', 3) || '-' || split_part(date, '/', 1) || '-' || "
    "split_part(date, '/', 2), '%Y-%m-%d')::DATE END"
)

# Sales lines with their sale day and exact amount.
_LINES = f"""lines AS (
  SELECT *, {_SALE_DAY} AS day, prod_price * prod_qty AS amount FROM shop_transactions
)"""

# English month names, January first.
_MONTHS = "('january','february','march','april','may','june','july','august','september','october','november','december')"

# Publication date text read day first in three forms, tried in order.
_PUB_DATE = f"""CASE
  WHEN regexp_full_match(date, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') AND split_part(date, '/', 3) <> '0000'
    THEN try_strptime(date, '%d/%m/%Y')::DATE
  WHEN regexp_full_match(date, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}') AND split_part(date, '-', 1) <> '0000'
    THEN try_strptime(date, '%Y-%m-%d')::DATE
  WHEN regexp_full_match(date, '\\d{{1,2}} +[A-Za-z]+ +\\d{{4}}') AND right(date, 4) <> '0000'
       AND lower(regexp_extract(date, '[A-Za-z]+')) IN {_MONTHS}
    THEN try_strptime(regexp_replace(date, ' +', ' ', 'g'), '%d %B %Y')::DATE
END"""

_PUB_FORM = f"""CASE
  WHEN regexp_full_match(date, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN 'dmy'
  WHEN regexp_full_match(date, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}') THEN 'ymd'
  WHEN regexp_full_match(date, '\\d{{1,2}} +[A-Za-z]+ +\\d{{4}}') THEN 'dmonthy'
END"""

_PUBS = """pubs AS (
  SELECT 'article' AS kind, line_no, id, title, date, journal FROM articles
  UNION ALL
  SELECT 'clinical_trial' AS kind, line_no, id, scientific_title AS title, date, journal FROM clinical_trials
)"""

# Mentions: titles folded (long s and dotted capital I as simple case folding
# treats them), split into word tokens, joined on each term's first word and
# checked with explicit word-character classes.
def _mentions_cte(pubs: str = _PUBS, carry: str = "", drugs: str = "drugs") -> str:
    return f"""{pubs},
folded AS (
  SELECT *, lower(translate(title, 'İſ', 'ıs')) AS ft FROM pubs WHERE title IS NOT NULL
),
toks AS (
  SELECT DISTINCT kind, line_no, ord, unnest(regexp_split_to_array(ft, '[^\\p{{L}}\\p{{N}}_]+')) AS tok FROM folded
),
terms AS (
  SELECT atccode, drug, lower(drug) AS fd, regexp_extract(lower(drug), '[\\p{{L}}\\p{{N}}_]+') AS k
  FROM {drugs} WHERE drug IS NOT NULL
),
m AS (
  SELECT d.atccode, d.drug, f.kind, f.line_no, f.title, {_PUB_DATE.replace('date', 'f.date').replace('f.f.date', 'f.date')} AS date,
         f.journal{carry}
  FROM toks t
  JOIN terms d ON t.tok = d.k AND d.k <> ''
  JOIN folded f ON f.kind = t.kind AND f.ord = t.ord
  WHERE d.fd = d.k
     OR regexp_matches(f.ft, '(^|[^\\p{{L}}\\p{{N}}_])' || d.fd || '($|[^\\p{{L}}\\p{{N}}_])')
)"""


# Table publications with their list order (source 0, then line number).
_ORDERED_PUBS = """pubs AS (
  SELECT 'article' AS kind, line_no, id, title, date, journal, {'src': 0, 'line_no': line_no, 'path': NULL, 'pos': NULL} AS ord
  FROM articles
  UNION ALL
  SELECT 'clinical_trial' AS kind, line_no, id, scientific_title AS title, date, journal,
         {'src': 0, 'line_no': line_no, 'path': NULL, 'pos': NULL} AS ord
  FROM clinical_trials
)"""

_MENTIONS = _mentions_cte(_ORDERED_PUBS)

# Article feed files: a comma before a closing bracket or brace is dropped
# outside strings, then each file parses as one array of article objects.
_FEED = """feed AS (
  SELECT path, regexp_replace(body, '("(?:[^"\\\\]|\\\\.)*")|,(\\s*[\\]}])', '\\1\\2', 'g') AS clean FROM article_files
),
parsed AS (
  SELECT path, from_json(clean, '[{"id":"VARCHAR","title":"VARCHAR","date":"VARCHAR","journal":"VARCHAR"}]') AS items
  FROM feed WHERE json_valid(clean) AND json_type(clean) = 'ARRAY'
),
feed_rows AS (
  SELECT path, CAST(i - 1 AS INTEGER) AS pos, items[i].id AS id, items[i].title AS title, items[i].date AS date,
         items[i].journal AS journal
  FROM parsed, range(1, len(items) + 1) r(i)
)"""

DAILY_SALES = f"""WITH {_LINES}
SELECT strftime(day, '%d-%m-%Y') AS date, CAST(SUM(amount) AS DOUBLE) AS ventes
FROM lines WHERE day >= DATE '2019-01-01' AND day < DATE '2020-01-01'
GROUP BY day ORDER BY day"""

CLIENT_CATEGORY_SALES = f"""WITH {_LINES}
SELECT l.client_id,
       CAST(SUM(l.amount) FILTER (WHERE p.product_type = 'MEUBLE') AS DOUBLE) AS ventes_meuble,
       CAST(SUM(l.amount) FILTER (WHERE p.product_type = 'DECO') AS DOUBLE) AS ventes_deco
FROM lines l JOIN product_nomenclature p ON p.product_id = l.prod_id
WHERE l.day >= DATE '2020-01-01' AND l.day < DATE '2021-01-01'
GROUP BY l.client_id ORDER BY l.client_id"""

CLIENT_CATEGORY_SALES_BY_YEAR = f"""WITH {_LINES}
SELECT CAST(year(l.day) AS INTEGER) AS year, l.client_id,
       CAST(SUM(l.amount) FILTER (WHERE p.product_type = 'MEUBLE') AS DOUBLE) AS ventes_meuble,
       CAST(SUM(l.amount) FILTER (WHERE p.product_type = 'DECO') AS DOUBLE) AS ventes_deco
FROM lines l JOIN product_nomenclature p ON p.product_id = l.prod_id
WHERE l.day IS NOT NULL
GROUP BY 1, 2"""

CLIENT_SALES_ALL_TYPES = f"""WITH {_LINES}
SELECT l.client_id,
       CAST(SUM(l.amount) FILTER (WHERE p.product_type = 'MEUBLE') AS DOUBLE) AS meuble,
       CAST(SUM(l.amount) FILTER (WHERE p.product_type = 'DECO') AS DOUBLE) AS deco,
       CAST(SUM(l.amount) FILTER (WHERE p.product_type = 'JARDIN') AS DOUBLE) AS jardin,
       CAST(SUM(l.amount) FILTER (WHERE p.product_type = 'LUMINAIRE') AS DOUBLE) AS luminaire,
       CAST(SUM(l.amount) FILTER (WHERE p.product_type = 'TEXTILE') AS DOUBLE) AS textile,
       CAST(SUM(l.amount) FILTER (WHERE p.product_type = 'CUISINE') AS DOUBLE) AS cuisine
FROM lines l JOIN product_nomenclature p ON p.product_id = l.prod_id
WHERE l.day >= DATE '2020-01-01' AND l.day < DATE '2021-01-01'
GROUP BY l.client_id"""

TYPED_TRANSACTIONS = f"""WITH {_LINES}
SELECT day AS date, order_id, client_id, prod_id, prod_price, prod_qty, ingested_at FROM lines"""

TRANSACTIONS_IN_YEAR = f"""WITH {_LINES}
SELECT day AS date, order_id, client_id, prod_id, prod_price, prod_qty, ingested_at FROM lines
WHERE day >= DATE '2019-01-01' AND day < DATE '2020-01-01'"""

TRANSACTIONS_WITH_PRODUCTS = f"""WITH {_LINES}
SELECT l.day AS date, l.order_id, l.client_id, l.prod_id, l.prod_price, l.prod_qty,
       CAST(l.amount AS DOUBLE) AS amount, p.product_type, p.product_name
FROM lines l JOIN product_nomenclature p ON p.product_id = l.prod_id"""

REVENUE_BY_PRODUCT = f"""WITH {_LINES}
SELECT prod_id, CAST(SUM(amount) AS DOUBLE) AS revenue, COUNT(*) AS n_lines FROM lines GROUP BY prod_id"""

DAILY_SALES_ALL_YEARS = f"""WITH {_LINES}
SELECT day, CAST(SUM(amount) AS DOUBLE) AS ventes FROM lines WHERE day IS NOT NULL GROUP BY day"""

RUNNING_DAILY_SALES = f"""WITH {_LINES}, d AS (
  SELECT day, SUM(amount) AS v FROM lines WHERE day IS NOT NULL GROUP BY day
)
SELECT day, CAST(v AS DOUBLE) AS ventes,
       CAST(SUM(v) OVER (PARTITION BY year(day) ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS ytd
FROM d"""

MONTHLY_SALES = f"""WITH {_LINES}
SELECT strftime(day, '%Y-%m') AS month, CAST(SUM(amount) AS DOUBLE) AS ventes,
       COUNT(DISTINCT order_id) AS n_orders, COUNT(*) AS n_lines
FROM lines WHERE day IS NOT NULL GROUP BY 1"""

SALES_YEAR_OVER_YEAR = f"""WITH {_LINES}, m AS (
  SELECT date_trunc('month', day) AS m, CAST(SUM(amount) AS DOUBLE) AS v FROM lines WHERE day IS NOT NULL GROUP BY 1
)
SELECT strftime(a.m, '%Y-%m') AS month, a.v AS ventes, b.v AS ventes_prev_year,
       CASE WHEN b.v <> 0 THEN a.v / b.v - 1 END AS growth
FROM m a LEFT JOIN m b ON b.m = a.m - INTERVAL 1 YEAR"""

YEARLY_CATEGORY_ROLLUP = f"""WITH {_LINES}, j AS (
  SELECT CAST(year(l.day) AS INTEGER) AS year, p.product_type, l.amount
  FROM lines l JOIN product_nomenclature p ON p.product_id = l.prod_id WHERE l.day IS NOT NULL
)
SELECT 'type' AS level, year, product_type, CAST(SUM(amount) AS DOUBLE) AS revenue FROM j GROUP BY year, product_type
UNION ALL
SELECT 'year', year, NULL, CAST(SUM(amount) AS DOUBLE) FROM j GROUP BY year
UNION ALL
SELECT 'all', NULL, NULL, CAST(SUM(amount) AS DOUBLE) FROM j"""

TOP_CLIENTS_BY_REVENUE = f"""WITH {_LINES}, c AS (
  SELECT CAST(year(day) AS INTEGER) AS year, client_id, CAST(SUM(amount) AS DOUBLE) AS revenue
  FROM lines WHERE day IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY revenue DESC, client_id) AS INTEGER) AS rank
  FROM c WHERE revenue IS NOT NULL
)
SELECT year, rank, client_id, revenue FROM r WHERE rank <= 10"""

CLIENT_COHORT_RETENTION = f"""WITH {_LINES}, cm AS (
  SELECT DISTINCT client_id, date_trunc('month', day) AS m FROM lines WHERE day IS NOT NULL
), c AS (
  SELECT client_id, m, min(m) OVER (PARTITION BY client_id) AS cohort FROM cm
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       CAST((year(m) - year(cohort)) * 12 + month(m) - month(cohort) AS INTEGER) AS months_since,
       COUNT(*) AS n_clients
FROM c GROUP BY 1, 2"""

ORDER_TOTALS = f"""WITH {_LINES}
SELECT order_id, min(client_id) AS client_id, min(day) AS day, COUNT(*) AS n_lines,
       CAST(SUM(amount) AS DOUBLE) AS total
FROM lines GROUP BY order_id"""

PRODUCT_PAIRS_IN_ORDERS = """WITH op AS (SELECT DISTINCT order_id, prod_id FROM shop_transactions)
SELECT a.prod_id AS prod_a, b.prod_id AS prod_b, COUNT(*) AS n_orders
FROM op a JOIN op b ON a.order_id = b.order_id AND a.prod_id < b.prod_id
GROUP BY 1, 2 HAVING COUNT(*) >= 2"""

CLIENT_CATEGORY_SHARE = f"""WITH {_LINES}, t AS (
  SELECT l.client_id, p.product_type, SUM(l.amount) AS rev
  FROM lines l JOIN product_nomenclature p ON p.product_id = l.prod_id GROUP BY 1, 2
)
SELECT client_id, product_type, CAST(rev AS DOUBLE) AS revenue,
       CASE WHEN SUM(rev) OVER (PARTITION BY client_id) <> 0
            THEN CAST(rev AS DOUBLE) / CAST(SUM(rev) OVER (PARTITION BY client_id) AS DOUBLE) END AS share
FROM t"""

PRODUCT_REVENUE_RANK_BY_TYPE = f"""WITH {_LINES}, t AS (
  SELECT p.product_type, l.prod_id, CAST(SUM(l.amount) AS DOUBLE) AS revenue
  FROM lines l JOIN product_nomenclature p ON p.product_id = l.prod_id GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_type ORDER BY revenue DESC, prod_id) AS INTEGER) AS rank
  FROM t WHERE revenue IS NOT NULL
)
SELECT product_type, rank, prod_id, revenue FROM r WHERE rank <= 5"""

DUPLICATE_TRANSACTIONS = """SELECT date, order_id, client_id, prod_id, prod_price, prod_qty, ingested_at, COUNT(*) AS n_copies
FROM shop_transactions GROUP BY ALL HAVING COUNT(*) > 1"""

TRANSACTIONS_DEDUPLICATED = """SELECT DISTINCT date, order_id, client_id, prod_id, prod_price, prod_qty, ingested_at
FROM shop_transactions"""

UNKNOWN_PRODUCT_SALES = f"""WITH {_LINES}
SELECT prod_id, COUNT(*) AS n_lines, CAST(SUM(amount) AS DOUBLE) AS revenue FROM lines
WHERE prod_id NOT IN (SELECT product_id FROM product_nomenclature)
GROUP BY prod_id"""

PRODUCT_ID_CONFLICTS = """SELECT product_id, COUNT(*) AS n_rows,
       coalesce(list_sort(list_distinct(list(product_type))), []) AS types
FROM product_nomenclature GROUP BY product_id HAVING COUNT(*) > 1"""

LATE_TRANSACTIONS = f"""WITH {_LINES}, d AS (
  SELECT order_id, client_id, prod_id, day, ingested_at,
         (epoch_us(ingested_at) - CAST(day - DATE '1970-01-01' AS BIGINT) * 86400000000) / 3600000000.0 AS delay_hours
  FROM lines WHERE day IS NOT NULL
)
SELECT * FROM d WHERE delay_hours > 48"""

VALIDATE_TERM_NAMES = """SELECT 'drugs' AS source, CAST(NULL AS BIGINT) AS batch_id, atccode, drug FROM drugs
WHERE drug IS NULL OR NOT regexp_full_match(drug, '[A-Z0-9-]+')
UNION ALL
SELECT 'drug_batches', batch_id, atccode, drug FROM drug_batches
WHERE drug IS NULL OR NOT regexp_full_match(drug, '[A-Z0-9-]+')"""

VALIDATE_TERM_IDS = """SELECT 'drugs' AS source, CAST(NULL AS BIGINT) AS batch_id, atccode, COUNT(DISTINCT drug) AS n_names
FROM drugs WHERE atccode IS NOT NULL GROUP BY atccode HAVING COUNT(DISTINCT drug) > 1
UNION ALL
SELECT 'drug_batches', batch_id, atccode, COUNT(DISTINCT drug) FROM drug_batches
WHERE atccode IS NOT NULL GROUP BY batch_id, atccode HAVING COUNT(DISTINCT drug) > 1"""

DRUG_NAME_COLLISIONS = """SELECT drug, COUNT(DISTINCT atccode) AS n_codes, list_sort(list_distinct(list(atccode))) AS atccodes
FROM drugs WHERE drug IS NOT NULL GROUP BY drug HAVING COUNT(DISTINCT atccode) > 1"""

DICTIONARY_UPSERT = """WITH valid AS (
  SELECT * FROM drug_batches WHERE atccode IS NOT NULL AND regexp_full_match(drug, '[A-Z0-9-]+')
), per AS (
  SELECT batch_id, atccode, min(drug) AS drug, max(received_at) AS received_at FROM valid
  GROUP BY batch_id, atccode HAVING COUNT(DISTINCT drug) = 1
), last AS (
  SELECT atccode, arg_max(drug, (received_at, batch_id)) AS drug, max(received_at) AS updated_at FROM per GROUP BY atccode
), start AS (
  SELECT atccode, min(drug) AS drug FROM drugs GROUP BY atccode
)
SELECT coalesce(l.atccode, s.atccode) AS atccode, coalesce(l.drug, s.drug) AS drug, l.updated_at
FROM start s FULL OUTER JOIN last l ON l.atccode = s.atccode
WHERE coalesce(l.drug, s.drug) IS NOT NULL"""

CATALOGUE_LOAD = """SELECT 'drugs' AS table_name, COUNT(*) AS n_rows, 2 AS n_columns FROM drugs
UNION ALL SELECT 'articles', COUNT(*), 5 FROM articles
UNION ALL SELECT 'clinical_trials', COUNT(*), 5 FROM clinical_trials"""

PARQUET_PUBLICATIONS_SCAN = f"""WITH {_PUBS} SELECT kind, line_no, id, title, date, journal FROM pubs"""

# A CSV round trip reads fields that were empty strings back as null.
PUBLICATIONS_CSV_INGEST = f"""WITH {_PUBS}
SELECT kind, line_no, NULLIF(id, '') AS id, NULLIF(title, '') AS title, NULLIF(date, '') AS date,
       NULLIF(journal, '') AS journal
FROM pubs"""

PUBLICATION_DATES = f"""WITH {_PUBS}, d AS (
  SELECT kind, line_no, date AS date_text, {_PUB_DATE} AS date FROM pubs
)
SELECT d.kind, d.line_no, d.date_text, d.date,
       CASE WHEN d.date IS NOT NULL THEN {_PUB_FORM.replace('date', 'd.date_text')} END AS form
FROM d"""

TRIAL_FRAGMENTS = """SELECT a.line_no AS first_line_no, a.id,
       coalesce(a.scientific_title, '') || ' ' || coalesce(b.scientific_title, '') AS title,
       a.date, b.journal
FROM clinical_trials a JOIN clinical_trials b ON b.line_no = a.line_no + 1
WHERE a.id IS NOT NULL AND a.journal IS NULL AND b.id IS NULL AND b.date IS NULL"""

DUPLICATE_PUBLICATIONS = f"""WITH {_PUBS}
SELECT kind, min(line_no) AS first_line_no, COUNT(*) AS n_rows, id, title, date, journal
FROM pubs GROUP BY kind, id, title, date, journal HAVING COUNT(*) > 1"""

JOURNAL_NAME_VARIANTS = f"""WITH {_PUBS}, j AS (
  SELECT journal, lower(regexp_replace(journal, '^\\s+|\\s+$', '', 'g')) AS norm_name FROM pubs WHERE journal IS NOT NULL
)
SELECT norm_name, list_sort(list_distinct(list(journal))) AS variants, COUNT(*) AS n_rows
FROM j GROUP BY norm_name HAVING COUNT(DISTINCT journal) > 1"""

DRUG_MENTIONS = f"""WITH {_MENTIONS} SELECT atccode, drug, kind, line_no, title, date, journal FROM m"""

ARTICLE_MENTIONS = f"""WITH {_MENTIONS} SELECT atccode, drug, line_no, title, date, journal FROM m WHERE kind = 'article'"""

TRIAL_MENTIONS = f"""WITH {_MENTIONS}
SELECT atccode, drug, line_no, title, date, journal FROM m WHERE kind = 'clinical_trial'"""

JOURNAL_REF_COUNTS = f"""WITH {_MENTIONS}
SELECT atccode, journal AS journal_name, date, COUNT(*) AS ref_count FROM m
WHERE journal IS NOT NULL GROUP BY 1, 2, 3"""

UNMENTIONED_DRUGS = f"""WITH {_MENTIONS}
SELECT DISTINCT atccode, drug FROM drugs
WHERE atccode NOT IN (SELECT atccode FROM m)"""

JOURNAL_DIVERSITY = f"""WITH {_MENTIONS}
SELECT journal AS journal_name, COUNT(DISTINCT atccode) AS n_drugs FROM m WHERE journal IS NOT NULL GROUP BY 1"""

MOST_DIVERSE_JOURNAL = f"""WITH {_MENTIONS}
SELECT journal AS journal_name, COUNT(DISTINCT atccode) AS n_drugs FROM m WHERE journal IS NOT NULL
GROUP BY 1 ORDER BY n_drugs DESC, journal_name LIMIT 1"""

TOP_JOURNALS = f"""WITH {_MENTIONS}, d AS (
  SELECT journal AS journal_name, COUNT(DISTINCT atccode) AS n_drugs FROM m WHERE journal IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n_drugs DESC, journal_name) AS INTEGER) AS rank, journal_name, n_drugs
FROM d ORDER BY n_drugs DESC, journal_name LIMIT 10"""

DISTINCT_DRUG_JOURNALS = f"""WITH {_MENTIONS}
SELECT DISTINCT atccode, journal AS journal_name FROM m WHERE journal IS NOT NULL"""

DRUG_MENTION_SUMMARY = f"""WITH {_MENTIONS}, s AS (
  SELECT atccode, COUNT(*) FILTER (WHERE kind = 'article') AS n_articles,
         COUNT(*) FILTER (WHERE kind = 'clinical_trial') AS n_trials, COUNT(DISTINCT journal) AS n_journals
  FROM m GROUP BY atccode
)
SELECT c.atccode, coalesce(s.n_articles, 0) AS n_articles, coalesce(s.n_trials, 0) AS n_trials,
       coalesce(s.n_journals, 0) AS n_journals
FROM (SELECT DISTINCT atccode FROM drugs) c LEFT JOIN s ON s.atccode = c.atccode"""

DRUG_TOP_JOURNAL = f"""WITH {_MENTIONS}, c AS (
  SELECT atccode, journal, COUNT(*) AS n FROM m WHERE journal IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY atccode ORDER BY n DESC, journal) AS rk FROM c
)
SELECT atccode, journal AS journal_name, n AS n_mentions FROM r WHERE rk = 1"""

DRUG_FIRST_MENTION = f"""WITH {_MENTIONS}
SELECT atccode, min(date) AS first_date, max(date) AS last_date, COUNT(*) AS n_mentions FROM m GROUP BY atccode"""

DRUG_MENTIONS_BY_YEAR = f"""WITH {_MENTIONS}
SELECT atccode, CAST(year(date) AS INTEGER) AS year,
       COUNT(*) FILTER (WHERE kind = 'article') AS n_articles,
       COUNT(*) FILTER (WHERE kind = 'clinical_trial') AS n_trials
FROM m GROUP BY 1, 2"""

DRUG_COOCCURRENCE = f"""WITH {_MENTIONS}, s AS (SELECT DISTINCT kind, line_no, atccode FROM m)
SELECT a.atccode AS atccode_a, b.atccode AS atccode_b, COUNT(*) AS n_publications
FROM s a JOIN s b ON a.kind = b.kind AND a.line_no = b.line_no AND a.atccode < b.atccode
GROUP BY 1, 2"""

WHOLE_WORD_FILTER = f"""WITH {_PUBS}
SELECT kind, line_no, title FROM pubs
WHERE regexp_matches(lower(translate(title, 'İſ', 'ıs')), '(^|[^\\p{{L}}\\p{{N}}_])korvexaline($|[^\\p{{L}}\\p{{N}}_])')"""

PUBLICATION_QUARANTINE = f"""WITH {_MENTIONS}, mentioned AS (SELECT DISTINCT kind, line_no FROM m),
p AS (
  SELECT kind, line_no, 'title_missing' AS problem FROM pubs WHERE title IS NULL OR regexp_full_match(title, '\\s*')
  UNION ALL SELECT kind, line_no, 'date_unreadable' FROM pubs WHERE ({_PUB_DATE}) IS NULL
  UNION ALL SELECT kind, line_no, 'journal_missing' FROM pubs WHERE journal IS NULL
  UNION ALL SELECT kind, line_no, 'id_missing' FROM pubs WHERE id IS NULL OR id = ''
)
SELECT p.kind, p.line_no, p.problem, (x.line_no IS NOT NULL) AS mentioned
FROM p LEFT JOIN mentioned x ON x.kind = p.kind AND x.line_no = p.line_no"""

# The nested graph: one row per distinct (atccode, drug) of the dictionary.
def _graph_parts(mentions: str, drugs: str = "drugs") -> str:
    return f"""{mentions},
nodes AS (SELECT DISTINCT atccode, drug FROM {drugs}),
a AS (
  SELECT atccode, list({{'date': strftime(date, '%Y-%m-%d'), 'article_name': title}} ORDER BY ord) AS refs
  FROM m WHERE kind = 'article' GROUP BY atccode
),
t AS (
  SELECT atccode, list({{'date': strftime(date, '%Y-%m-%d'), 'clinical_trial_name': title}} ORDER BY ord) AS refs
  FROM m WHERE kind = 'clinical_trial' GROUP BY atccode
),
jc AS (
  SELECT atccode, journal, strftime(date, '%Y-%m-%d') AS d, COUNT(*) AS n FROM m
  WHERE journal IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2, 3
),
j AS (
  SELECT atccode, list({{'date': d, 'journal_name': journal, 'ref_count': n}} ORDER BY journal, d) AS refs
  FROM jc GROUP BY atccode
)"""


_GRAPH_PARTS = _graph_parts(_mentions_cte(_ORDERED_PUBS, ", f.ord"))

MENTION_GRAPH = f"""WITH {_GRAPH_PARTS}
SELECT n.atccode AS id, n.drug AS name,
       coalesce(t.refs, []) AS clinical_trial_references,
       coalesce(a.refs, []) AS article_references,
       coalesce(j.refs, []) AS journal_references
FROM nodes n LEFT JOIN t ON t.atccode = n.atccode LEFT JOIN a ON a.atccode = n.atccode
LEFT JOIN j ON j.atccode = n.atccode"""

MENTION_GRAPH_FLAT = f"""WITH {_GRAPH_PARTS},
items AS (
  SELECT atccode, 'article' AS list, CAST(row_number() OVER (PARTITION BY atccode ORDER BY ord) - 1 AS INTEGER) AS pos,
         strftime(date, '%Y-%m-%d') AS date, title AS label, CAST(NULL AS BIGINT) AS ref_count
  FROM m WHERE kind = 'article'
  UNION ALL
  SELECT atccode, 'clinical_trial', CAST(row_number() OVER (PARTITION BY atccode ORDER BY ord) - 1 AS INTEGER),
         strftime(date, '%Y-%m-%d'), title, CAST(NULL AS BIGINT)
  FROM m WHERE kind = 'clinical_trial'
  UNION ALL
  SELECT atccode, 'journal', CAST(row_number() OVER (PARTITION BY atccode ORDER BY journal, d) - 1 AS INTEGER),
         d, journal, n
  FROM jc
)
SELECT n.atccode AS id, n.drug AS name, i.list, i.pos, i.date, i.label, i.ref_count
FROM nodes n LEFT JOIN items i ON i.atccode = n.atccode"""

# Lenient graph: invalid names and codes with two names are left out; an
# unreadable date stays in the lists as null and adds no journal entry.
_CLEAN_DRUGS = """clean_drugs AS (
  SELECT * FROM drugs
  WHERE drug IS NOT NULL AND regexp_full_match(drug, '[A-Z0-9-]+')
    AND atccode NOT IN (
      SELECT atccode FROM drugs WHERE drug IS NOT NULL GROUP BY atccode HAVING COUNT(DISTINCT drug) > 1
    )
),
"""

MENTION_GRAPH_LENIENT = f"""WITH {_CLEAN_DRUGS}{_graph_parts(_mentions_cte(_ORDERED_PUBS, ", f.ord", "clean_drugs"), "clean_drugs")}
SELECT n.atccode AS id, n.drug AS name,
       coalesce(t.refs, []) AS clinical_trial_references,
       coalesce(a.refs, []) AS article_references,
       coalesce(j.refs, []) AS journal_references
FROM nodes n LEFT JOIN t ON t.atccode = n.atccode LEFT JOIN a ON a.atccode = n.atccode
LEFT JOIN j ON j.atccode = n.atccode"""

ARTICLES_JSON_INGEST = f"""WITH {_FEED}
SELECT path, pos, id, title, date, journal FROM feed_rows"""

# Feed articles follow all table articles, by path and position in the file.
_PUBS_WITH_FEED = f"""{_FEED},
pubs AS (
  SELECT 'article' AS kind, line_no, id, title, date, journal, {{'src': 0, 'line_no': line_no, 'path': NULL, 'pos': NULL}} AS ord
  FROM articles
  UNION ALL
  SELECT 'clinical_trial' AS kind, line_no, id, scientific_title AS title, date, journal,
         {{'src': 0, 'line_no': line_no, 'path': NULL, 'pos': NULL}} AS ord
  FROM clinical_trials
  UNION ALL
  SELECT 'article' AS kind, NULL AS line_no, id, title, date, journal, {{'src': 1, 'line_no': NULL, 'path': path, 'pos': pos}} AS ord
  FROM feed_rows
)"""

MENTION_GRAPH_WITH_JSON_ARTICLES = f"""WITH {_graph_parts(_mentions_cte(_PUBS_WITH_FEED, ", f.ord"))}
SELECT n.atccode AS id, n.drug AS name,
       coalesce(t.refs, []) AS clinical_trial_references,
       coalesce(a.refs, []) AS article_references,
       coalesce(j.refs, []) AS journal_references
FROM nodes n LEFT JOIN t ON t.atccode = n.atccode LEFT JOIN a ON a.atccode = n.atccode
LEFT JOIN j ON j.atccode = n.atccode"""

JOURNAL_DRUG_TRENDS = f"""WITH {_MENTIONS}
SELECT journal AS journal_name, atccode, strftime(date, '%Y-%m') AS month, COUNT(*) AS n_mentions
FROM m WHERE journal IS NOT NULL GROUP BY 1, 2, 3"""

CLIENT_PURCHASE_GAPS = f"""WITH {_LINES}, d AS (
  SELECT DISTINCT client_id, day FROM lines WHERE day IS NOT NULL
), g AS (
  SELECT client_id, day, day - lag(day) OVER (PARTITION BY client_id ORDER BY day) AS gap FROM d
)
SELECT client_id, COUNT(*) AS n_days, min(day) AS first_day, max(day) AS last_day,
       avg(gap) AS mean_gap_days, max(gap) AS max_gap_days
FROM g GROUP BY client_id"""

QUERIES = {
    "journal_drug_trends": JOURNAL_DRUG_TRENDS,
    "client_purchase_gaps": CLIENT_PURCHASE_GAPS,
    "articles_json_ingest": ARTICLES_JSON_INGEST,
    "mention_graph_lenient": MENTION_GRAPH_LENIENT,
    "mention_graph_with_json_articles": MENTION_GRAPH_WITH_JSON_ARTICLES,
    "mention_graph": MENTION_GRAPH,
    "mention_graph_incremental": MENTION_GRAPH,
    "mention_graph_flat": MENTION_GRAPH_FLAT,
    "daily_sales": DAILY_SALES,
    "client_category_sales": CLIENT_CATEGORY_SALES,
    "client_category_sales_sql": CLIENT_CATEGORY_SALES,
    "client_category_sales_by_year": CLIENT_CATEGORY_SALES_BY_YEAR,
    "client_sales_all_types": CLIENT_SALES_ALL_TYPES,
    "typed_transactions": TYPED_TRANSACTIONS,
    "transactions_in_year": TRANSACTIONS_IN_YEAR,
    "transactions_with_products": TRANSACTIONS_WITH_PRODUCTS,
    "revenue_by_product": REVENUE_BY_PRODUCT,
    "daily_sales_all_years": DAILY_SALES_ALL_YEARS,
    "running_daily_sales": RUNNING_DAILY_SALES,
    "monthly_sales": MONTHLY_SALES,
    "sales_year_over_year": SALES_YEAR_OVER_YEAR,
    "yearly_category_rollup": YEARLY_CATEGORY_ROLLUP,
    "top_clients_by_revenue": TOP_CLIENTS_BY_REVENUE,
    "client_cohort_retention": CLIENT_COHORT_RETENTION,
    "order_totals": ORDER_TOTALS,
    "product_pairs_in_orders": PRODUCT_PAIRS_IN_ORDERS,
    "client_category_share": CLIENT_CATEGORY_SHARE,
    "product_revenue_rank_by_type": PRODUCT_REVENUE_RANK_BY_TYPE,
    "duplicate_transactions": DUPLICATE_TRANSACTIONS,
    "transactions_deduplicated": TRANSACTIONS_DEDUPLICATED,
    "unknown_product_sales": UNKNOWN_PRODUCT_SALES,
    "product_id_conflicts": PRODUCT_ID_CONFLICTS,
    "late_transactions": LATE_TRANSACTIONS,
    "catalogue_load": CATALOGUE_LOAD,
    "parquet_publications_scan": PARQUET_PUBLICATIONS_SCAN,
    "publications_csv_ingest": PUBLICATIONS_CSV_INGEST,
    "publication_dates": PUBLICATION_DATES,
    "trial_fragments": TRIAL_FRAGMENTS,
    "duplicate_publications": DUPLICATE_PUBLICATIONS,
    "journal_name_variants": JOURNAL_NAME_VARIANTS,
    "drug_mentions": DRUG_MENTIONS,
    "drug_mentions_stream": DRUG_MENTIONS,
    "repartition_input": DRUG_MENTIONS,
    "article_mentions": ARTICLE_MENTIONS,
    "trial_mentions": TRIAL_MENTIONS,
    "journal_ref_counts": JOURNAL_REF_COUNTS,
    "unmentioned_drugs": UNMENTIONED_DRUGS,
    "journal_diversity": JOURNAL_DIVERSITY,
    "journal_diversity_stream": JOURNAL_DIVERSITY,
    "most_diverse_journal": MOST_DIVERSE_JOURNAL,
    "most_diverse_journal_from_saved_graph": MOST_DIVERSE_JOURNAL,
    "top_journals": TOP_JOURNALS,
    "distinct_drug_journals": DISTINCT_DRUG_JOURNALS,
    "drug_mention_summary": DRUG_MENTION_SUMMARY,
    "drug_top_journal": DRUG_TOP_JOURNAL,
    "drug_first_mention": DRUG_FIRST_MENTION,
    "drug_mentions_by_year": DRUG_MENTIONS_BY_YEAR,
    "drug_cooccurrence": DRUG_COOCCURRENCE,
    "whole_word_filter": WHOLE_WORD_FILTER,
    "publication_quarantine": PUBLICATION_QUARANTINE,
}
