"""Reference SQL (DuckDB dialect) stating what several jobs compute.

Each constant is a complete query over the raw tables registered as views
under their own names (``products``, ``stop_words``, ``product_requests``).
The tests run them in DuckDB and compare with the Spark jobs; they restate
the rules independently of how the jobs are planned on Spark.
"""

from __future__ import annotations

# Current products: last version per id by the version order, nulls first;
# prepared products: label trimmed and upper-cased, defaults filled;
# labelled products with their md5 split.
_PREPARED = r"""
dist AS (SELECT DISTINCT * FROM products),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, loaded_at DESC NULLS LAST,
      feed_file DESC NULLS LAST, product_group DESC NULLS LAST, main_text DESC NULLS LAST,
      add_text DESC NULLS LAST, manufacturer DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY id) AS version_count
  FROM dist),
cur AS (
  SELECT id, product_group, main_text, add_text, manufacturer, updated_at, loaded_at, feed_file,
         version_count::BIGINT AS version_count
  FROM ranked WHERE rn = 1),
prep AS (
  SELECT id,
    NULLIF(upper(regexp_replace(product_group, '^\s+|\s+$', '', 'g')), '') AS product_group,
    coalesce(main_text, 'NO_TEXT') AS main_text,
    coalesce(add_text, '') AS add_text,
    coalesce(manufacturer, 'NO_Manufacturer') AS manufacturer
  FROM cur),
lab AS (
  SELECT *,
    CASE WHEN ('0x' || substr(md5(CAST(id AS VARCHAR)), 1, 8))::BIGINT % 10 < 7 THEN 'train' ELSE 'test' END AS split
  FROM prep WHERE product_group IS NOT NULL),
train AS (SELECT * FROM lab WHERE split = 'train'),
test AS (SELECT * FROM lab WHERE split = 'test')
"""

# English terms of every prepared product, counted per (id, field, term).
_TERMS = r"""
stop AS (SELECT DISTINCT lower(word) AS w FROM stop_words WHERE language = 'english'),
tok AS (
  SELECT id, 'main' AS field,
    unnest(list_filter(string_split_regex(lower(main_text), '[ \t\n\r\f\v]+'), lambda x: length(x) > 0)) AS term
  FROM prep
  UNION ALL
  SELECT id, 'add' AS field,
    unnest(list_filter(string_split_regex(lower(add_text), '[ \t\n\r\f\v]+'), lambda x: length(x) > 0)) AS term
  FROM prep),
tf AS (
  SELECT id, field, term, count(*)::BIGINT AS tf
  FROM tok WHERE lower(term) NOT IN (SELECT w FROM stop) GROUP BY id, field, term),
train_tf AS (SELECT tf.*, train.product_group FROM tf JOIN train USING (id)),
n_train AS (SELECT count(*) AS n FROM train)
"""

# Term-keyed multinomial Naive Bayes with smoothing 1, fitted on training
# rows, scored on test rows.
_BAYES = r"""
labels AS (
  SELECT product_group, count(*) AS n,
         (row_number() OVER (ORDER BY count(*) DESC, product_group) - 1)::DOUBLE AS label
  FROM train GROUP BY product_group),
feat AS (
  SELECT id, 'term' AS kind, field, term AS value, tf::DOUBLE AS x FROM tf
  UNION ALL
  SELECT id, 'manufacturer' AS kind, '' AS field, manufacturer AS value, 1.0 AS x FROM prep),
trainfeat AS (SELECT f.*, t.product_group FROM feat f JOIN train t USING (id)),
vocab AS (SELECT DISTINCT kind, field, value FROM trainfeat),
nv AS (SELECT count(*) AS v FROM vocab),
sums AS (SELECT product_group, kind, field, value, sum(x) AS t FROM trainfeat GROUP BY ALL),
tc AS (SELECT product_group, sum(t) AS t FROM sums GROUP BY product_group),
lp AS (
  SELECT s.product_group, s.kind, s.field, s.value, ln(s.t + 1) - ln(tc.t + nv.v) AS lp
  FROM sums s JOIN tc USING (product_group) CROSS JOIN nv),
lp_zero AS (SELECT product_group, -ln(tc.t + nv.v) AS lp0 FROM tc CROSS JOIN nv),
prior AS (
  SELECT product_group, label,
         ln(n + 1) - ln((SELECT sum(n) FROM labels) + (SELECT count(*) FROM labels)) AS p
  FROM labels),
testfeat AS (SELECT f.* FROM feat f JOIN test USING (id) SEMI JOIN vocab USING (kind, field, value)),
scores AS (
  SELECT t.id, c.product_group AS cls, c.label,
         c.p + coalesce(sum(tf.x * coalesce(lp.lp, z.lp0)), 0) AS raw
  FROM test t CROSS JOIN prior c
  JOIN lp_zero z ON z.product_group = c.product_group
  LEFT JOIN testfeat tf ON tf.id = t.id
  LEFT JOIN lp ON lp.product_group = c.product_group AND lp.kind = tf.kind
              AND lp.field = tf.field AND lp.value = tf.value
  GROUP BY t.id, c.product_group, c.label, c.p),
best AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY raw DESC, label) AS r,
         max(raw) OVER (PARTITION BY id) AS mx
  FROM scores),
norm AS (SELECT id, sum(exp(raw - mx)) AS z FROM best GROUP BY id),
pred AS (
  SELECT b.id, t.product_group, b.cls AS predicted_group, b.label AS prediction, 1.0 / n.z AS probability
  FROM best b JOIN norm n USING (id) JOIN test t USING (id) WHERE b.r = 1)
"""

CURRENT_PRODUCTS_SQL = f"WITH {_PREPARED} SELECT * FROM cur"

PREPARED_PRODUCTS_SQL = f"WITH {_PREPARED} SELECT * FROM prep"

SPLIT_SQL = f"WITH {_PREPARED} SELECT id, split FROM lab"

SPLIT_COUNTS_SQL = f"""WITH {_PREPARED}
SELECT s.split, count(lab.id)::BIGINT AS rows
FROM (VALUES ('train'), ('test')) s(split) LEFT JOIN lab USING (split) GROUP BY s.split"""

CLASS_BALANCE_SQL = f"""WITH {_PREPARED}
SELECT split, product_group, count(*)::BIGINT AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM lab GROUP BY split, product_group"""

LABEL_INDEX_SQL = f"""WITH {_PREPARED}
SELECT product_group, count(*)::BIGINT AS n,
       (row_number() OVER (ORDER BY count(*) DESC, product_group) - 1)::DOUBLE AS label
FROM train GROUP BY product_group"""

MANUFACTURER_INDEX_SQL = f"""WITH {_PREPARED}
SELECT manufacturer, count(*)::BIGINT AS n,
       (row_number() OVER (ORDER BY count(*) DESC, manufacturer) - 1)::DOUBLE AS idx
FROM train GROUP BY manufacturer"""

MANUFACTURER_PROFILE_SQL = f"""WITH {_PREPARED},
pairs AS (SELECT manufacturer, product_group, count(*) AS n FROM train GROUP BY ALL),
ranked_pairs AS (
  SELECT *, row_number() OVER (PARTITION BY manufacturer ORDER BY n DESC, product_group) AS r,
         sum(n) OVER (PARTITION BY manufacturer) AS rows,
         count(*) OVER (PARTITION BY manufacturer) AS groups
  FROM pairs)
SELECT manufacturer, rows::BIGINT AS rows, groups::BIGINT AS groups, product_group AS top_group, n / rows AS top_share
FROM ranked_pairs WHERE r = 1"""

NULL_PROFILE_SQL = r"""
SELECT c.column_name,
  count(*) FILTER (WHERE v IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE v IS NOT NULL AND regexp_matches(v, '^\s*$'))::BIGINT AS blanks,
  count(*)::BIGINT AS total_rows
FROM (
  SELECT 'product_group' AS column_name, product_group AS v FROM products
  UNION ALL SELECT 'main_text', main_text FROM products
  UNION ALL SELECT 'add_text', add_text FROM products
  UNION ALL SELECT 'manufacturer', manufacturer FROM products) c
GROUP BY c.column_name"""

DISTINCT_MANUFACTURERS_SQL = r"""
SELECT count(DISTINCT manufacturer)::BIGINT AS raw_distinct,
       count(DISTINCT NULLIF(lower(regexp_replace(manufacturer, '^\s+|\s+$', '', 'g')), ''))::BIGINT AS folded_distinct,
       count(manufacturer)::BIGINT AS rows_with_manufacturer
FROM products"""

EXCLUDE_FAKE_ADD_TEXT_SQL = f"WITH {_PREPARED} SELECT id, add_text FROM cur WHERE add_text <> 'fake'"

TERM_FREQUENCY_SQL = f"WITH {_PREPARED}, {_TERMS} SELECT id, field, term, tf FROM tf"

DOCUMENT_FREQUENCY_SQL = f"""WITH {_PREPARED}, {_TERMS}
SELECT field, term, count(*)::BIGINT AS df, ln(((SELECT n FROM n_train) + 1.0) / (count(*) + 1.0)) AS idf
FROM train_tf GROUP BY field, term"""

TFIDF_SQL = f"""WITH {_PREPARED}, {_TERMS},
idf AS (SELECT field, term, ln(((SELECT n FROM n_train) + 1.0) / (count(*) + 1.0)) AS idf FROM train_tf GROUP BY ALL)
SELECT tf.id, tf.field, tf.term, tf.tf, tf.tf * coalesce(idf.idf, ln((SELECT n FROM n_train) + 1.0)) AS tfidf
FROM tf LEFT JOIN idf USING (field, term)"""

TOP_TERMS_SQL = f"""WITH {_PREPARED}, {_TERMS},
stats AS (SELECT product_group, field, term, sum(tf)::BIGINT AS occurrences, count(*)::BIGINT AS documents
          FROM train_tf GROUP BY ALL),
ranked_terms AS (SELECT *, row_number() OVER (PARTITION BY product_group, field ORDER BY occurrences DESC, term) AS rank
                 FROM stats)
SELECT product_group, field, rank::INTEGER AS rank, term, occurrences, documents FROM ranked_terms WHERE rank <= 10"""

NB_PREDICT_SQL = f"WITH {_PREPARED}, {_TERMS}, {_BAYES} SELECT * FROM pred"

NB_CONFUSION_SQL = f"""WITH {_PREPARED}, {_TERMS}, {_BAYES}
SELECT product_group, predicted_group, count(*)::BIGINT AS rows FROM pred GROUP BY ALL"""

NB_ACCURACY_SQL = f"""WITH {_PREPARED}, {_TERMS}, {_BAYES}
SELECT 'Naive Bayes' AS algorithm, count(*)::BIGINT AS test_rows,
       count(*) FILTER (WHERE predicted_group = product_group)::BIGINT AS correct,
       count(*) FILTER (WHERE predicted_group = product_group) / count(*) AS accuracy
FROM pred"""

_PER_CLASS = r"""
groups AS (SELECT product_group AS g FROM pred UNION SELECT predicted_group FROM pred),
per_class AS (
  SELECT g AS product_group,
    (SELECT count(*) FROM pred WHERE product_group = g)::BIGINT AS support,
    (SELECT count(*) FROM pred WHERE predicted_group = g)::BIGINT AS predicted,
    (SELECT count(*) FROM pred WHERE product_group = g AND predicted_group = g)::BIGINT AS tp
  FROM groups)
"""

NB_PER_CLASS_SQL = f"""WITH {_PREPARED}, {_TERMS}, {_BAYES}, {_PER_CLASS}
SELECT product_group, support, predicted, tp,
  CASE WHEN predicted > 0 THEN tp / predicted END AS precision,
  CASE WHEN support > 0 THEN tp / support END AS recall,
  2.0 * tp / (support + predicted) AS f1
FROM per_class"""

NB_F1_SQL = f"""WITH {_PREPARED}, {_TERMS}, {_BAYES}, {_PER_CLASS}
SELECT 'Naive Bayes' AS algorithm, sum(support * 2.0 * tp / (support + predicted)) / sum(support) AS f1
FROM per_class"""

NB_TOP_PREDICTIONS_SQL = f"""WITH {_PREPARED}, {_TERMS}, {_BAYES}
SELECT (row_number() OVER (ORDER BY probability DESC, id))::INTEGER AS rank, id, product_group, predicted_group, probability
FROM pred ORDER BY probability DESC, id LIMIT 10"""

NB_DECODE_SQL = f"""WITH {_PREPARED}, {_TERMS}, {_BAYES}
SELECT p.id, p.prediction, l.product_group AS predicted_group
FROM pred p LEFT JOIN labels l ON l.label = p.prediction"""

DEDUPE_REQUESTS_SQL = r"""
WITH ordered AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, sent_at DESC NULLS LAST,
           algorithm DESC NULLS LAST, main_text DESC NULLS LAST, add_text DESC NULLS LAST,
           manufacturer DESC NULLS LAST) AS r,
         count(*) OVER (PARTITION BY request_id) AS receipts
  FROM product_requests)
SELECT request_id, sent_at, received_at, algorithm, main_text, add_text, manufacturer, receipts::BIGINT AS receipts
FROM ordered WHERE r = 1"""

ROUTE_REQUESTS_SQL = r"""
WITH d AS (
  SELECT request_id, algorithm FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, sent_at DESC NULLS LAST,
             algorithm DESC NULLS LAST, main_text DESC NULLS LAST, add_text DESC NULLS LAST,
             manufacturer DESC NULLS LAST) AS r
    FROM product_requests) WHERE r = 1)
SELECT request_id, algorithm,
  CASE lower(regexp_replace(algorithm, '^\s+|\s+$', '', 'g'))
    WHEN '1' THEN 'lr' WHEN 'lr' THEN 'lr' WHEN '2' THEN 'nb' WHEN 'nb' THEN 'nb' ELSE 'rejected' END AS route
FROM d"""

UNSEEN_MANUFACTURERS_SQL = f"""WITH {_PREPARED},
d AS (
  SELECT request_id, received_at, manufacturer FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, sent_at DESC NULLS LAST,
             algorithm DESC NULLS LAST, main_text DESC NULLS LAST, add_text DESC NULLS LAST,
             manufacturer DESC NULLS LAST) AS r
    FROM product_requests) WHERE r = 1),
filled AS (SELECT coalesce(manufacturer, 'NO_Manufacturer') AS manufacturer, received_at FROM d)
SELECT manufacturer, count(*)::BIGINT AS requests, min(received_at) AS first_received
FROM filled WHERE manufacturer NOT IN (SELECT manufacturer FROM train) GROUP BY manufacturer"""


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL."""
    return {
        "upsert_latest_products": CURRENT_PRODUCTS_SQL,
        "fill_defaults": PREPARED_PRODUCTS_SQL,
        "split_train_test": SPLIT_SQL,
        "split_counts": SPLIT_COUNTS_SQL,
        "class_balance_by_split": CLASS_BALANCE_SQL,
        "label_index": LABEL_INDEX_SQL,
        "manufacturer_index": MANUFACTURER_INDEX_SQL,
        "manufacturer_group_profile": MANUFACTURER_PROFILE_SQL,
        "null_profile": NULL_PROFILE_SQL,
        "distinct_manufacturers": DISTINCT_MANUFACTURERS_SQL,
        "exclude_add_text_value": EXCLUDE_FAKE_ADD_TEXT_SQL,
        "term_frequency": TERM_FREQUENCY_SQL,
        "document_frequency_idf": DOCUMENT_FREQUENCY_SQL,
        "tfidf_weights": TFIDF_SQL,
        "top_terms_per_group": TOP_TERMS_SQL,
        "nb_predict": NB_PREDICT_SQL,
        "confusion_matrix": NB_CONFUSION_SQL,
        "accuracy": NB_ACCURACY_SQL,
        "per_class_metrics": NB_PER_CLASS_SQL,
        "f1_weighted": NB_F1_SQL,
        "top_predictions": NB_TOP_PREDICTIONS_SQL,
        "decode_predictions": NB_DECODE_SQL,
        "dedupe_requests": DEDUPE_REQUESTS_SQL,
        "route_requests_by_algorithm": ROUTE_REQUESTS_SQL,
        "unseen_manufacturers_in_requests": UNSEEN_MANUFACTURERS_SQL,
    }
