"""Small hand-built tables written to a scratch folder, for edge-case tests.

All rows are made up for the tests. Maps are built with SQL ``map(...)`` so
their entry order is the order written here.
"""

from __future__ import annotations

import tempfile

from shelfwise.sources.tables import SCHEMAS

PRODUCT_SQL = """
SELECT * FROM VALUES
  ('A', 'Red  Piano ', CAST(10 AS DOUBLE), NULL, 'Acme',
   array(array('Music', 'Keys')), map('Music', 5),
   map('also_viewed', array('B', 'B', 'C', 'D', 'Z')), 'd'),
  ('B', '', CAST(20 AS DOUBLE), NULL, 'acme',
   array(array(), array('Toys')), map(), map('also_viewed', array()), NULL),
  ('C', NULL, CAST(NULL AS DOUBLE), NULL, NULL,
   array(array('')), CAST(NULL AS MAP<STRING, INT>), map('other', array('A')), NULL),
  ('D', 'unknown', CAST(0 AS DOUBLE), NULL, 'Acme',
   array(array('Music')), map('Toys', 9, 'Music', 1),
   map('also_viewed', array('C', 'Z'), 'bought_together', array('A', 'D', 'A', 'E')), NULL),
  ('E', ' ', CAST(50 AS DOUBLE), NULL, NULL,
   CAST(NULL AS ARRAY<ARRAY<STRING>>), map('Toys', 1),
   map('also_viewed', array('E', 'A')), NULL)
AS t(asin, title, price, imUrl, brand, categories, salesRank, related, description)
"""

REVIEW_SQL = """
SELECT * FROM VALUES
  ('R1', 'A', 'n', array(CAST(1 AS BIGINT), CAST(2 AS BIGINT)), 'good one', CAST(5 AS DOUBLE), 's',
   CAST(1057276800 AS BIGINT), '07 4, 2003'),
  ('R2', 'A', 'n', array(CAST(3 AS BIGINT), CAST(3 AS BIGINT)), '', CAST(3 AS DOUBLE), 's',
   CAST(1057276800 AS BIGINT), '07 4, 2003'),
  ('R3', 'A', NULL, array(CAST(0 AS BIGINT), CAST(0 AS BIGINT)), NULL, CAST(NULL AS DOUBLE), 's',
   CAST(1057363200 AS BIGINT), '07 5, 2003'),
  ('R4', 'B', 'm', array(CAST(2 AS BIGINT), CAST(1 AS BIGINT)), 'meh\tok', CAST(2 AS DOUBLE), 's',
   CAST(1057276800 AS BIGINT), '7 4, 2003'),
  ('R5', 'C', 'm', array(CAST(0 AS BIGINT), CAST(1 AS BIGINT)), 'x', CAST(NULL AS DOUBLE), 's',
   CAST(1057276800 AS BIGINT), '07 4, 2003'),
  ('R6', 'Z', 'm', array(CAST(0 AS BIGINT), CAST(1 AS BIGINT)), 'orphan', CAST(0 AS DOUBLE), 's',
   CAST(1057276800 AS BIGINT), '07 4, 2003'),
  ('R6', 'Z', 'm', array(CAST(0 AS BIGINT), CAST(1 AS BIGINT)), 'orphan', CAST(0 AS DOUBLE), 's',
   CAST(1057276800 AS BIGINT), '07 4, 2003')
AS t(reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime,
     reviewTime)
"""


def write_tables(spark, tables: dict[str, str]) -> str:
    """Write each ``name -> SELECT`` as ``<folder>/<name>.parquet`` with the
    declared schema and return the folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, sql in tables.items():
        df = spark.sql(sql)
        schema = SCHEMAS[name]
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
