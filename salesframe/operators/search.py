"""Product similarity search over text vectors.

* :func:`embed_documents` adds a unit vector to each product document: by default hashed words
  and letter triples, which rank by spelling, or the vectors of a caller's model.
* :func:`product_vector_table` stores the vectors once and reuses a
  non-empty stored table on later runs.
* :func:`refresh_vectors` brings that table in step with a changed catalog and embeds only what is new.
* :func:`exact_search` ranks every product for every distinct query text, block
  by block: each task scores a bounded number of queries against a bounded number
  of products with one matrix product, and the best of all blocks are merged.
* :func:`approximate_search` is an inverted-file index for catalogs where that
  takes too long: MLlib k-means (cosine) assigns products to clusters, and each query
  meets only the products of its nearest clusters, in the same kind of blocks.

Requests are first reduced to distinct normalised texts (one text may stand
for a large share of all requests); results are joined back through a
salted key so that hot texts spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, predict_batch_udf
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesframe.functions.text import DEFAULT_DIMENSIONS, normalized_text, with_embedding
from salesframe.session import work_dir
from salesframe.sources import versions
from salesframe.sources.tables import path_exists

# A function without arguments that loads a model and returns another one, which turns an array
# of texts into a matrix with one row each.  The model is loaded once in each Python worker.
Encoder = Callable[[], Callable[[np.ndarray], np.ndarray]]
# Texts that a model gets at a time.
ENCODED_AT_ONCE = 256

DEFAULT_RESULTS = 5
# Salt buckets used to spread a popular query text over tasks when joining
# results back to requests.
SALT = 8
# Most queries and products (about) scored in one task, and queries scored at once.
GROUP_QUERIES = 2_000
GROUP_PRODUCTS = 10_000
SCORED_AT_ONCE = 200

RESULT_SCHEMA = "qkey string, rank int, id string, distance double"


def with_vectors(df: DataFrame, text: str, key: str, output: str, dimensions: int = DEFAULT_DIMENSIONS,
                 encoder: Encoder | None = None) -> DataFrame:
    """``df`` with a vector of length one (array<float>) for column ``text``; all zeros stay zeros.

    ``key`` must identify rows.  ``dimensions`` applies to the default vectors only.
    """
    if encoder is None:
        return with_embedding(df, text, key, output, dimensions)

    def load() -> Callable[[np.ndarray], np.ndarray]:
        encode = encoder()

        def unit_vectors(texts: np.ndarray) -> np.ndarray:
            vectors = np.asarray(encode(texts), dtype=np.float32)
            lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
            return vectors / np.where(lengths > 0, lengths, 1)

        return unit_vectors

    vectors = predict_batch_udf(load, return_type=T.ArrayType(T.FloatType()), batch_size=ENCODED_AT_ONCE)
    return df.withColumn(output, vectors(F.coalesce(F.col(text), F.lit(""))))


def embed_documents(docs: DataFrame, dimensions: int = DEFAULT_DIMENSIONS, encoder: Encoder | None = None) -> DataFrame:
    """Documents with a unit text vector ``embedding`` (array<float>)."""
    return with_vectors(docs, "document", "id", "embedding", dimensions, encoder)


def product_vector_table(spark: SparkSession, docs: DataFrame, path: str, rebuild: bool = False,
                         dimensions: int = DEFAULT_DIMENSIONS, encoder: Encoder | None = None) -> DataFrame:
    """Stored vectors of the documents; a non-empty stored table is reused as is."""
    folder = versions.published_folder(spark, path)
    if rebuild or folder is None or spark.read.parquet(folder).isEmpty():
        folder = versions.stage(embed_documents(docs, dimensions, encoder), path)
        versions.publish(spark, path, folder)
    return spark.read.parquet(folder)


def refresh_vectors(spark: SparkSession, docs: DataFrame, path: str, dimensions: int = DEFAULT_DIMENSIONS,
                    encoder: Encoder | None = None) -> DataFrame:
    """Bring the vectors stored at ``path`` in step with ``docs``, which has one row for each id.

    Only documents that are new or differ from the stored ones are embedded, the others keep their vectors, and
    products that ``docs`` lacks leave the table.  Searches see the old vectors until the new
    table is complete; if nothing differs, it isn't written.  Returns one row with the numbers of products
    ``added``, ``changed``, ``removed`` and ``kept``.  The stored vectors must come from the same encoder.
    """
    folder = versions.published_folder(spark, path)
    stored = (spark.read.parquet(folder) if folder else
              embed_documents(docs.limit(0), dimensions, encoder))
    old = stored.select("id", F.col("document").alias("_stored"))
    compared = docs.join(old.withColumn("_known", F.lit(True)), "id", "full").select(
        F.when(F.col("document").isNull(), "removed").when(F.col("_known").isNull(), "added")
        .when(F.col("document") == F.col("_stored"), "kept").otherwise("changed").alias("state"))
    counts = dict(compared.groupBy("state").count().collect())
    found = [counts.get(state, 0) for state in ("added", "changed", "removed", "kept")]
    if folder is None or any(found[:3]):
        same = ["id", "document"]
        new = embed_documents(docs.join(stored.select(*same), same, "left_anti"), dimensions, encoder)
        kept = docs.join(stored.select(*same, "embedding"), same)
        versions.publish(spark, path, versions.stage(new.unionByName(kept), path))
    return spark.createDataFrame([tuple(found)], "added long, changed long, removed long, kept long")


def request_texts(requests: DataFrame, default_results: int = DEFAULT_RESULTS) -> DataFrame:
    """Requests with their normalised text key and wanted result count."""
    return requests.select(
        "request_id", "asked_at", "query_text",
        normalized_text(F.col("query_text")).alias("qkey"),
        F.coalesce(F.col("n_results"), F.lit(default_results)).alias("k"))


def distinct_queries(requests: DataFrame, dimensions: int = DEFAULT_DIMENSIONS, encoder: Encoder | None = None) -> DataFrame:
    """One row per distinct non-empty text: its vector and the most results wanted."""
    wanted = (requests.filter((F.col("qkey") != "") & (F.col("k") > 0))
              .groupBy("qkey").agg(F.max("k").alias("k")))
    return with_vectors(wanted, "qkey", "qkey", "qvec", dimensions, encoder)


def _with_words(vectors: DataFrame) -> DataFrame:
    """Vectors that aren't all zeros."""
    return vectors.filter(F.exists("embedding", lambda x: x != 0))


def _empty_result() -> pd.DataFrame:
    return pd.DataFrame({"qkey": pd.Series([], dtype=object), "rank": pd.Series([], dtype="int32"),
                         "id": pd.Series([], dtype=object), "distance": pd.Series([], dtype="float64")})


def _top_k(qkeys, qvecs, ks, ids, mat):
    """Rows (qkey, rank, id, distance) of the k nearest products per query.

    ``ids`` are sorted, so sorting by (distance, position) breaks ties by id.
    """
    out_q, out_r, out_i, out_d = [], [], [], []
    if len(ids) == 0 or len(qkeys) == 0:
        return _empty_result()
    mat = np.asarray(mat, dtype=np.float64)
    for at in range(0, len(qkeys), SCORED_AT_ONCE):
        part = slice(at, at + SCORED_AT_ONCE)
        q = np.stack([np.asarray(v, dtype=np.float64) for v in qvecs[part]])
        # Rounded, so that equal vectors tie wherever they are scored.
        dist = np.round(1.0 - q @ mat.T, 9)
        for row, key, k in zip(dist, qkeys[part], ks[part]):
            k = int(min(k, len(ids)))
            near = np.flatnonzero(row <= np.partition(row, k - 1)[k - 1])
            order = near[np.lexsort((near, row[near]))[:k]]
            out_q += [key] * k
            out_r += list(range(1, k + 1))
            out_i += list(ids[order])
            out_d += list(row[order])
    return pd.DataFrame({"qkey": pd.Series(out_q, dtype=object),
                         "rank": np.array(out_r, dtype=np.int32),
                         "id": pd.Series(out_i, dtype=object),
                         "distance": np.array(out_d, dtype=np.float64)})


def exact_search(queries: DataFrame, vectors: DataFrame, group_queries: int = GROUP_QUERIES,
                 group_products: int = GROUP_PRODUCTS) -> DataFrame:
    """k nearest catalog products per distinct query by cosine distance."""
    together = F.lit(0).alias("cluster")
    return _search_groups(queries.select("qkey", "k", "qvec", together),
                          _with_words(vectors).select("id", "embedding", together), group_queries, group_products)


def answer_requests(requests: DataFrame, results: DataFrame, vectors: DataFrame,
                    salt: int = SALT) -> DataFrame:
    """One row per request and result rank, with the product's document.

    Results are replicated over ``salt`` buckets and each request picks one
    bucket, so a text asked by many requests joins in ``salt`` tasks.
    """
    docs = vectors.select("id", "document", "category", "sub_category")
    salted = results.join(docs, "id").withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
    reqs = requests.withColumn("_salt", F.pmod(F.col("request_id"), F.lit(salt)).cast("int"))
    joined = reqs.join(salted, ["qkey", "_salt"]).filter(F.col("rank") <= F.col("k"))
    return joined.select(
        "request_id", "query_text", "rank", F.col("id").alias("product_id"), "document",
        "category", "sub_category", "distance")


def product_search_requests(requests: DataFrame, vectors: DataFrame, dimensions: int = DEFAULT_DIMENSIONS,
                            encoder: Encoder | None = None) -> DataFrame:
    """Every request answered with its n nearest products (exact search).

    ``encoder`` must be the one that made ``vectors``.
    """
    reqs = request_texts(requests)
    results = exact_search(distinct_queries(reqs, dimensions, encoder), vectors)
    return answer_requests(reqs, results, vectors)


def build_index(vectors: DataFrame, clusters: int, seed: int = 7):
    """Cluster the product vectors (k-means, cosine); returns the products
    with their cluster and the centroid matrix (clusters x dimensions)."""
    live = _with_words(vectors).withColumn("_features", array_to_vector("embedding"))
    model = KMeans(k=clusters, seed=seed, distanceMeasure="cosine", featuresCol="_features",
                   predictionCol="cluster", maxIter=20).fit(live)
    centroids = np.array([c for c in model.clusterCenters()], dtype=np.float32)
    norms = np.linalg.norm(centroids, axis=1, keepdims=True)
    centroids = centroids / np.where(norms > 0, norms, 1.0)
    assigned = model.transform(live).select("id", "embedding", "cluster")
    return assigned, centroids


def approximate_search(queries: DataFrame, assigned: DataFrame, centroids: np.ndarray,
                       probes: int = 4, group_queries: int = GROUP_QUERIES,
                       group_products: int = GROUP_PRODUCTS) -> DataFrame:
    """Near-nearest products per query through the cluster index.

    Queries meet only the products of their ``probes`` nearest clusters, and of
    further ones while those hold fewer products than the query wants.
    """
    spark = queries.sparkSession
    counts = dict(assigned.groupBy("cluster").count().collect())
    sizes = np.array([counts.get(c, 0) for c in range(len(centroids))])
    shared = spark.sparkContext.broadcast((centroids, sizes))

    def probe(batches):
        cents, held = shared.value
        for pdf in batches:
            if pdf.empty:
                yield pd.DataFrame({"qkey": pd.Series([], dtype=object),
                                    "cluster": pd.Series([], dtype="int32")})
                continue
            q = np.stack([np.asarray(v, dtype=np.float32) for v in pdf["qvec"]])
            near = np.argsort(-(q @ cents.T), axis=1)
            short = held[near].cumsum(axis=1) < pdf["k"].to_numpy()[:, None]
            wanted = np.clip(short.sum(axis=1) + 1, min(probes, len(cents)), len(cents))
            yield pd.DataFrame({"qkey": np.repeat(pdf["qkey"].to_numpy(), wanted),
                                "cluster": near[np.arange(len(cents)) < wanted[:, None]].astype(np.int32)})

    probed = (queries.select("qkey", "k", "qvec").mapInPandas(probe, "qkey string, cluster int")
              .join(queries.select("qkey", "k", "qvec"), "qkey"))
    return _search_groups(probed, assigned, group_queries, group_products)


def _search_groups(probed: DataFrame, assigned: DataFrame, group_queries: int, group_products: int) -> DataFrame:
    """The k nearest products per query among those that share a cluster with it.

    ``probed`` has a row for each query and cluster, ``assigned`` one for each product.
    """
    # The queries feed both the group sizing and the groups; a reliable
    # checkpoint in the shared folder computes them once.
    work_dir(probed.sparkSession)
    probed = probed.checkpoint(eager=True)
    queries = probed.select("qkey", "k").distinct()
    # Each (cluster, salt, part) group holds a bounded share of a cluster: a
    # cluster with many products is cut into parts, one probed by many queries
    # into salts; queries are copied to every part, products to every salt.
    n_p = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("_np"))
    n_q = probed.groupBy("cluster").agg(F.count(F.lit(1)).alias("_nq"))
    layout = F.broadcast(n_p.join(n_q, "cluster", "full").select(
        "cluster",
        F.greatest(F.lit(1), F.ceil(F.coalesce("_np", F.lit(0)) / F.lit(group_products))).cast("int").alias("_parts"),
        F.greatest(F.lit(1), F.ceil(F.coalesce("_nq", F.lit(0)) / F.lit(group_queries))).cast("int").alias("_salts")))
    probed = (probed.join(layout, "cluster")
              .withColumn("_salt", F.pmod(F.xxhash64("qkey"), F.col("_salts")).cast("int"))
              .withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))))
    products = (assigned.join(layout, "cluster")
                .withColumn("_part", F.pmod(F.xxhash64("id"), F.col("_parts")).cast("int"))
                .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))))
    tagged = probed.select("cluster", "_salt", "_part", F.lit(True).alias("_query"),
                           F.col("qkey").alias("_key"), "k", F.col("qvec").alias("_vec")).unionByName(
        products.select("cluster", "_salt", "_part", F.lit(False).alias("_query"), F.col("id").alias("_key"),
                        F.lit(None).cast("int").alias("k"), F.col("embedding").alias("_vec")))

    def score(group: pd.DataFrame) -> pd.DataFrame:
        queries_g = group[group["_query"]]
        products_g = group[~group["_query"]].sort_values("_key")
        ids = products_g["_key"].to_numpy(dtype=object)
        mat = (np.stack([np.asarray(v, dtype=np.float32) for v in products_g["_vec"]])
               if len(products_g) else np.zeros((0, 1), dtype=np.float32))
        return _top_k(queries_g["_key"].tolist(), queries_g["_vec"].tolist(),
                      queries_g["k"].tolist(), ids, mat)

    partial = tagged.groupBy("cluster", "_salt", "_part").applyInPandas(score, RESULT_SCHEMA)
    w = Window.partitionBy("qkey").orderBy("distance", "id")
    return (partial.withColumn("rank", F.row_number().over(w))
            .join(queries.select("qkey", "k"), "qkey")
            .filter(F.col("rank") <= F.col("k")).select("qkey", "rank", "id", "distance"))


def vector_index(spark: SparkSession, vectors: DataFrame, path: str, clusters: int | None = None,
                 rebuild: bool = False):
    """The cluster index stored under ``path``: built once, reused after.

    Returns the products with their cluster (read from the stored table) and
    the centroid matrix.  Without ``clusters`` about sqrt(products) are used.
    """
    assigned_path, centroids_path = f"{path}/assigned", f"{path}/centroids"
    done = path_exists(spark, f"{assigned_path}/_SUCCESS") and path_exists(spark, f"{centroids_path}/_SUCCESS")
    if rebuild or not done:
        if clusters is None:
            clusters = max(2, int(np.sqrt(max(vectors.count(), 1))))
        assigned, centroids = build_index(vectors, clusters)
        assigned.sortWithinPartitions("cluster").write.mode("overwrite").parquet(assigned_path)
        spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centroids)],
                              "cluster int, centroid array<float>").coalesce(1) \
            .write.mode("overwrite").parquet(centroids_path)
    rows = spark.read.parquet(centroids_path).orderBy("cluster").collect()
    centroids = np.array([r["centroid"] for r in rows], dtype=np.float32)
    return spark.read.parquet(assigned_path), centroids


def approx_product_search(requests: DataFrame, vectors: DataFrame, index_path: str,
                          clusters: int | None = None, probes: int = 4,
                          dimensions: int = DEFAULT_DIMENSIONS, encoder: Encoder | None = None) -> DataFrame:
    """Every request answered through the stored cluster index (near-nearest)."""
    spark = requests.sparkSession
    reqs = request_texts(requests)
    assigned, centroids = vector_index(spark, vectors, index_path, clusters)
    results = approximate_search(distinct_queries(reqs, dimensions, encoder), assigned, centroids, probes)
    return answer_requests(reqs, results, vectors)


def search_relevance_report(results: DataFrame, requests: DataFrame, choices: DataFrame, products: DataFrame) -> DataFrame:
    """How the results of each request compare with the products opened after it.

    ``products`` gives the sub-category by which a result counts as related.
    """
    kinds = products.select("product_id", "sub_category").filter("sub_category is not null").distinct()
    opened = choices.join(requests.select("request_id"), "request_id").select("request_id", "product_id").distinct()
    totals = opened.groupBy("request_id").agg(F.count(F.lit(1)).alias("chosen"))
    wanted = opened.join(kinds, "product_id").select("request_id", "sub_category", F.lit(1).alias("_related")).distinct()
    shown = (results.select("request_id", "rank", "product_id")
             .join(opened.withColumn("_found", F.lit(1)), ["request_id", "product_id"], "left")
             .join(kinds, "product_id", "left").join(wanted, ["request_id", "sub_category"], "left")
             .groupBy("request_id").agg(
                 F.count(F.lit(1)).alias("results"), F.count("_found").alias("found"),
                 F.min(F.when(F.col("_found") == 1, F.col("rank"))).alias("first_rank"),
                 F.count("_related").alias("related")))
    none = F.lit(0).cast("bigint")
    return totals.join(shown, "request_id", "left").select(
        "request_id", F.coalesce("results", none).alias("results"), "chosen", F.coalesce("found", none).alias("found"),
        F.col("first_rank").cast("int").alias("first_rank"), F.coalesce("related", none).alias("related"))
