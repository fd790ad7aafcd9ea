"""Title tokens, vocabulary, skip-gram word vectors and cosine nearest neighbours."""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.functions.text import tokenize


def title_tokens(df: DataFrame, col: str = "title", out: str = "titleArray") -> DataFrame:
    return df.withColumn(out, tokenize(col))


def vocabulary(tokens: DataFrame, col: str = "titleArray", min_count: int = 100) -> DataFrame:
    """Tokens occurring at least ``min_count`` times over all lists (the empty
    token included), with their total count."""
    words = tokens.select(F.explode(col).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")).where(
        F.col("occurrences") >= min_count)


def fit_word_vectors(tokens: DataFrame, col: str = "titleArray", size: int = 16,
                     min_count: int = 100, window: int = 5, iterations: int = 1,
                     step: float = 0.025, seed: int = 42,
                     partitions: int = 4) -> Word2VecModel:
    """Train skip-gram embeddings (runs Spark jobs). NULL lists are left out.

    MLlib keeps the vocabulary and its vectors (vocabulary x ``size`` floats) on
    the driver; the corpus itself is processed in ``partitions`` tasks.
    """
    w2v = Word2Vec(vectorSize=size, minCount=min_count, windowSize=window,
                   maxIter=iterations, stepSize=step, seed=seed,
                   numPartitions=partitions, inputCol=col, outputCol="titleVector")
    return w2v.fit(tokens.where(F.col(col).isNotNull()).select(col))


def word_vectors(model: Word2VecModel) -> DataFrame:
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def _has_norm(col: str) -> Column:
    """Non-NULL vector without NULL or NaN elements and with a non-zero
    element, i.e. a usable, non-zero norm. Cheaper than computing the norm in
    the filter, which the optimizer would otherwise evaluate twice."""
    return (F.col(col).isNotNull()
            & ~F.exists(col, lambda x: x.isNull() | F.isnan(x))
            & F.exists(col, lambda x: x != 0))


def cosine_top_k(vectors: DataFrame, probes: DataFrame, id_col: str, vec_col: str,
                 k: int = 10) -> DataFrame:
    """For each probe, the ``k`` most cosine-similar other vectors.

    ``probes`` holds ``probe_id`` (same type as ``id_col``, any orderable type)
    and ``probe_vec``; it is broadcast, so it must be a bounded list (one row
    per probe asked for). Candidates need a non-NULL vector of the probe's
    length without NULL elements and a non-zero norm; the probe itself is never
    returned. Ties go to the smaller id. The rank filter lets Spark keep only k
    rows per probe on each partition before the shuffle.
    """
    usable = vectors.where(_has_norm(vec_col)).select(
        id_col, F.transform(vec_col, lambda x: x.cast("double")).alias("_v"))
    usable = usable.withColumn("_norm", F.sqrt(_dot(F.col("_v"), F.col("_v"))))
    p = probes.where(_has_norm("probe_vec")).select(
        "probe_id", F.transform("probe_vec", lambda x: x.cast("double")).alias("_p"))
    p = p.withColumn("_pnorm", F.sqrt(_dot(F.col("_p"), F.col("_p"))))
    pairs = usable.crossJoin(F.broadcast(p)).where(
        (F.size("_v") == F.size("_p")) & (F.col(id_col) != F.col("probe_id")))
    scored = pairs.select(
        "probe_id", id_col,
        (_dot(F.col("_v"), F.col("_p")) / (F.col("_norm") * F.col("_pnorm"))).alias("similarity"))
    order = Window.partitionBy("probe_id").orderBy(F.col("similarity").desc(), F.col(id_col).asc())
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("probe_id", F.col("rank").cast("int").alias("rank"), id_col, "similarity")
