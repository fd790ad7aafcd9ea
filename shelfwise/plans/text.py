"""Title tokens, vocabulary, word vectors, synonym report and cosine top-k."""

from __future__ import annotations

from pyspark.ml.feature import Word2VecModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from shelfwise.operators import text, text_search, vector_index
from shelfwise.plans._io import saved_report
from shelfwise.session import run_folder
from shelfwise.sources.sinks import save_model
from shelfwise.sources.tables import read_table

MIN_COUNT = 100

WORD_VECTORS_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("vector", T.ArrayType(T.DoubleType())),
])


def _tokens(spark, data_dir):
    return text.title_tokens(read_table(spark, data_dir, "product_processed"))


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each processed title with its lower-cased, space-split word list."""
    return _tokens(spark, data_dir).select("asin", "title", "titleArray")


def title_vocabulary(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Title tokens occurring at least ``min_count`` times, with their counts."""
    return text.vocabulary(_tokens(spark, data_dir), "titleArray", min_count)


def train_word_vectors(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT,
                       partitions: int | None = None) -> Word2VecModel | None:
    """Fit and save the title embedding model; None when no token reaches
    ``min_count`` (MLlib cannot train on an empty vocabulary). Trains in
    ``partitions`` tasks, by default one per input split and four at least."""
    tokens = _tokens(spark, data_dir)
    partitions = partitions or max(4, tokens.rdd.getNumPartitions())
    if text.vocabulary(tokens, "titleArray", min_count).limit(1).count() == 0:
        return None
    model = text.fit_word_vectors(tokens, "titleArray", min_count=min_count, partitions=partitions)
    save_model(spark, model, f"{run_folder(spark, 'models', data_dir)}/title_word2vec")
    return model


def title_word_vectors(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """16-dimensional skip-gram vectors of the title vocabulary."""
    model = train_word_vectors(spark, data_dir, min_count)
    if model is None:
        return spark.createDataFrame([], WORD_VECTORS_SCHEMA)
    return text.word_vectors(model)


def synonyms(vectors: DataFrame, probe_words: DataFrame, k: int = 10) -> DataFrame:
    """For each probe word (``probe_no``, ``probe``), its ``k`` nearest words by
    cosine similarity; ties go to the smaller word. Probe words without a
    vector give no rows."""
    vecs = vectors.select("word", "vector")
    probes = probe_words.join(
        vecs.select(F.col("word").alias("probe"), F.col("vector").alias("probe_vec")), "probe")
    top = text.cosine_top_k(vecs, probes.select(F.col("probe").alias("probe_id"), "probe_vec"),
                            "word", "vector", k)
    named = top.join(probes.select(F.col("probe").alias("probe_id"), "probe_no", "probe"),
                     "probe_id")
    return named.select("probe_no", "probe", "rank", "word", "similarity")


def default_probes(vocab: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most frequent non-empty vocabulary words, numbered from 0."""
    order = [F.col("occurrences").desc(), F.col("word").asc()]
    top = vocab.where(F.col("word") != "").orderBy(*order).limit(n)
    return top.select(F.col("word").alias("probe"),
                      (F.row_number().over(Window.orderBy(*order)) - 1).alias("probe_no"))


def title_synonym_report_of(spark: SparkSession, data_dir: str, probes: list[str] | None = None,
                            min_count: int = MIN_COUNT, k: int = 10) -> DataFrame:
    """One row: corpus rows, vocabulary size, the probe words and, for each,
    its ``k`` nearest words with cosine similarity."""
    tokens = _tokens(spark, data_dir)
    vocab = text.vocabulary(tokens, "titleArray", min_count)
    counts = tokens.agg(F.count(F.lit(1)).alias("count_total")).crossJoin(
        vocab.agg(F.count(F.lit(1)).alias("size_vocabulary")))
    n = 3 if probes is None else len(probes)
    if probes is None:
        probe_df = default_probes(vocab, n)
    else:
        probe_df = spark.createDataFrame(
            [(w, i) for i, w in enumerate(probes)], "probe string, probe_no int")
    model = train_word_vectors(spark, data_dir, min_count)
    entry = T.ArrayType(T.StructType([T.StructField("word", T.StringType()),
                                      T.StructField("similarity", T.DoubleType())]))
    if model is None:
        cols = [F.lit(None).cast("array<string>").alias("probe_words")] + [
            F.lit(None).cast(entry).alias(f"word_{i}_synonyms") for i in range(n)]
        return counts.select("count_total", "size_vocabulary", *cols)
    syn = synonyms(text.word_vectors(model), probe_df, k)
    ordered = F.struct("rank", "word", "similarity")
    lists = [F.transform(
        F.sort_array(F.collect_list(F.when(F.col("probe_no") == i, ordered))),
        lambda s: F.struct(s["word"].alias("word"), s["similarity"].alias("similarity"))
    ).alias(f"word_{i}_synonyms") for i in range(n)]
    per_probe = syn.agg(*lists)
    words = probe_df.agg(F.transform(F.sort_array(F.collect_list(F.struct("probe_no", "probe"))),
                                     lambda s: s["probe"]).alias("probe_words"))
    return counts.crossJoin(words).crossJoin(per_probe)


def title_synonym_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus size, vocabulary size and ten nearest words of three probe words;
    saved as ``task_5``."""
    return saved_report(spark, data_dir, "task_5", title_synonym_report_of(spark, data_dir))


def category_title_top_words(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per processed category, its ``k`` most frequent non-empty title tokens."""
    tokens = _tokens(spark, data_dir).select("category", F.explode("titleArray").alias("word"))
    counts = tokens.where(F.col("word") != "").groupBy("category", "word").agg(
        F.count(F.lit(1)).alias("occurrences"))
    order = Window.partitionBy("category").orderBy(F.col("occurrences").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "word", "occurrences")


DEFAULT_EMBEDDING_PROBES = (0, 1, 2, 3, 4)


def embedding_cosine_top_k(spark: SparkSession, data_dir: str,
                           probes: tuple[int, ...] = DEFAULT_EMBEDDING_PROBES,
                           k: int = 10) -> DataFrame:
    """For each probe id, the ``k`` most cosine-similar other vectors of the
    embedding table. The probe list is a parameter, broadcast as a bounded table."""
    table = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    wanted = spark.createDataFrame([(int(p),) for p in probes], "probe_id bigint")
    probe_rows = table.join(F.broadcast(wanted), table["vec_id"] == wanted["probe_id"]).select(
        "probe_id", F.col("embedding").alias("probe_vec"))
    return text.cosine_top_k(table, probe_rows, "vec_id", "embedding", k)


def embedding_index_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every embedding, its ``k`` nearest others by cosine, answered from an index that
    is saved first. At least 95 % of them are the true ones."""
    path = f"{run_folder(spark, 'indexes', data_dir)}/embeddings"
    vector_index.build_index(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", path, k)
    return vector_index.search_index(spark, path, k=k).withColumnRenamed("id", "vec_id")


REVIEW_KEY = ["reviewerID", "asin", "unixReviewTime"]


def review_text_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each search of a few words, the ``k`` reviews that match it best, answered from an
    index of all review texts that is saved first."""
    path = f"{run_folder(spark, 'indexes', data_dir)}/review_texts"
    text_search.build_text_index(read_table(spark, data_dir, "review"), REVIEW_KEY, "reviewText", path)
    return text_search.search_texts(spark, path, read_table(spark, data_dir, "searches"), REVIEW_KEY, k)


# ---- SQL (DuckDB) stating the same results, used by the tests ----

TITLE_VOCABULARY_SQL = """
SELECT w AS word, count(*) AS occurrences
FROM (SELECT unnest(string_split(lower(title), ' ')) AS w FROM product_processed
      WHERE title IS NOT NULL) t
GROUP BY w HAVING count(*) >= 100
"""

CATEGORY_TITLE_TOP_WORDS_SQL = """
WITH t AS (SELECT category, unnest(string_split(lower(title), ' ')) AS word
           FROM product_processed),
c AS (SELECT category, word, count(*) AS occurrences FROM t WHERE word <> ''
      GROUP BY category, word),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY occurrences DESC, word)
        AS rk FROM c)
SELECT category, CAST(rk AS INTEGER) AS rank, word, occurrences FROM r WHERE rk <= 5
"""

EMBEDDING_COSINE_TOP_K_SQL = """
WITH e AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
           WHERE embedding IS NOT NULL AND NOT list_contains(list_transform(embedding, lambda x: x IS NULL), true)),
n AS (SELECT vec_id, v, sqrt(list_dot_product(v, v)) AS nv FROM e),
u AS (SELECT * FROM n WHERE nv > 0),
p AS (SELECT vec_id AS probe_id, v AS pv, nv AS pn FROM u WHERE vec_id IN (0, 1, 2, 3, 4)),
s AS (SELECT p.probe_id, u.vec_id, list_dot_product(u.v, p.pv) / (u.nv * p.pn) AS similarity
      FROM p JOIN u ON len(u.v) = len(p.pv) AND u.vec_id <> p.probe_id),
r AS (SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY similarity DESC, vec_id) AS rk
      FROM s)
SELECT probe_id, CAST(rk AS INTEGER) AS rank, vec_id, similarity FROM r WHERE rk <= 10
"""
