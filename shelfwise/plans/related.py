"""Jobs over the ``related`` map: edge tables, neighbour prices, in-degree,
mutual links and bundle prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import relations, triangles
from shelfwise.sources.tables import read_table


def _product(spark, data_dir):
    return read_table(spark, data_dir, "product")


def related_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of every relation list."""
    return relations.related_edges(_product(spark, data_dir))


def also_viewed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each also-viewed link with the listed price of every priced row of its target."""
    return relations.also_viewed_edges(_product(spark, data_dir))


def related_price_by_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue row and relation: list length and mean listed price."""
    return relations.related_price_by_relation(_product(spark, data_dir))


def also_viewed_in_degree(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` keys listed as also viewed by the most distinct other products."""
    return relations.in_degree_top(_product(spark, data_dir), k)


def mutual_also_viewed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered product pairs that list each other as also viewed."""
    return relations.mutual_pairs(_product(spark, data_dir))


def bought_together_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total listed price of each bought-together bundle, the product included."""
    return relations.bundle_price(_product(spark, data_dir))


def also_viewed_page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every product by how often a shopper who keeps following
    also-viewed links would come across it."""
    return relations.page_rank(_product(spark, data_dir))


def also_viewed_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, how many products are viewed along with it, and which share of their
    pairs is viewed together too: high within a niche, low around a bestseller."""
    links = relations.distinct_links(_product(spark, data_dir))
    return triangles.clustering(links).withColumnRenamed("node", "asin")


# ---- SQL (DuckDB) stating the same results, used by the tests ----

RELATED_EDGES_SQL = """
WITH r AS (SELECT asin, unnest(map_keys(related)) AS relation,
                  unnest(map_values(related)) AS l FROM product)
SELECT asin, relation, CAST(i AS INTEGER) AS pos, l[i] AS target
FROM (SELECT asin, relation, l, generate_subscripts(l, 1) AS i FROM r) t
"""

_ALSO_VIEWED_SQL = """
SELECT asin, unnest(CASE WHEN len(related['also_viewed']) > 0
                         THEN related['also_viewed'] END) AS target FROM product
"""

ALSO_VIEWED_EDGES_SQL = f"""
WITH e AS ({_ALSO_VIEWED_SQL})
SELECT e.asin, e.target, p.price AS target_price
FROM e JOIN product p ON p.asin = e.target WHERE p.price IS NOT NULL
"""

RELATED_PRICE_BY_RELATION_SQL = """
WITH numbered AS (SELECT row_number() OVER () AS rid, asin, related FROM product),
base AS (SELECT rid, asin, unnest(map_keys(related)) AS relation,
                unnest(map_values(related)) AS l FROM numbered),
lists AS (SELECT * FROM base WHERE len(l) > 0),
priced AS (SELECT asin AS target, sum(price) AS s, count(price) AS c
           FROM product WHERE price IS NOT NULL GROUP BY asin),
e AS (SELECT rid, relation, unnest(l) AS target FROM lists),
m AS (SELECT rid, relation, sum(s) / sum(c) AS mean_price
      FROM e JOIN priced USING (target) GROUP BY rid, relation)
SELECT lists.asin, lists.relation, CAST(len(lists.l) AS INTEGER) AS n_related, m.mean_price
FROM lists LEFT JOIN m USING (rid, relation)
"""

_DISTINCT_LINKS_SQL = f"""
SELECT DISTINCT asin, target FROM ({_ALSO_VIEWED_SQL}) e WHERE target <> asin
"""

ALSO_VIEWED_IN_DEGREE_SQL = f"""
WITH e AS ({_DISTINCT_LINKS_SQL}),
d AS (SELECT target, count(*) AS in_degree FROM e GROUP BY target
      ORDER BY in_degree DESC, target LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, target) AS INTEGER) AS rank,
       target, in_degree, target IN (SELECT asin FROM product) AS in_catalog
FROM d
"""

MUTUAL_ALSO_VIEWED_PAIRS_SQL = f"""
WITH e AS ({_DISTINCT_LINKS_SQL})
SELECT a.asin AS asin_a, a.target AS asin_b
FROM e a JOIN e b ON a.asin = b.target AND a.target = b.asin
WHERE a.asin < a.target
"""

BOUGHT_TOGETHER_PRICE_SQL = """
WITH base AS (SELECT row_number() OVER () AS rid, asin, price,
                     related['bought_together'] AS l FROM product),
b AS (SELECT * FROM base WHERE price IS NOT NULL AND len(l) > 0),
m AS (SELECT DISTINCT rid, t FROM (SELECT rid, asin, unnest(l) AS t FROM b) x WHERE t <> asin),
mins AS (SELECT asin AS t, min(price) AS mp FROM product WHERE price IS NOT NULL GROUP BY asin),
agg AS (SELECT m.rid, count(*) AS n_members, count(mins.mp) AS n_priced, sum(mins.mp) AS s
        FROM m LEFT JOIN mins USING (t) GROUP BY m.rid)
SELECT b.asin, CAST(coalesce(agg.n_members, 0) AS INTEGER) AS n_members,
       CAST(coalesce(agg.n_priced, 0) AS INTEGER) AS n_priced,
       b.price + coalesce(agg.s, 0) AS bundle_price
FROM b LEFT JOIN agg USING (rid)
"""

ALSO_VIEWED_TRIANGLES_SQL = """
WITH l AS (SELECT asin AS x, unnest(related['also_viewed']) AS y FROM product),
e AS (SELECT x, y FROM l WHERE x <> y UNION SELECT y, x FROM l WHERE x <> y),
n AS (SELECT x AS asin, count(*) AS n_neighbours FROM e GROUP BY x),
t AS (SELECT a.x AS asin, count(*) // 2 AS n FROM e a JOIN e b ON a.x = b.x JOIN e c ON c.x = a.y AND c.y = b.y GROUP BY a.x)
SELECT asin, n_neighbours, coalesce(n, 0) AS n_triangles,
  CASE WHEN n_neighbours > 1 THEN coalesce(n, 0) / (n_neighbours * (n_neighbours - 1) / 2) END AS clustering
FROM n LEFT JOIN t USING (asin)
"""
