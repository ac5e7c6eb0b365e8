"""Named embedding and scoring jobs: user vectors, labels, model training.

``*_SQL`` constants state the deterministic results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchkin.functions.vectors import DIM
from searchkin.operators import clustering as cl
from searchkin.operators import embedding as emb
from searchkin.operators import keywords as kw
from searchkin.operators import points as pts
from searchkin.operators import related
from searchkin.operators.training import fit_keyword_vectors
from searchkin.plans.keywords import _GOOD_LINES_SQL
from searchkin.session import cut_lineage, new_work_dir
from searchkin.sources import textfiles as tf
from searchkin.sources import versioned
from searchkin.sources.models import ClusterModel, KeywordEmbedding
from searchkin.sources.tables import read_table

# Seed of every training of keyword vectors, so reruns are identical.
TRAINING_SEED = 20181117


def _label(df: DataFrame, model, dim: int = DIM) -> DataFrame:
    best = cl.nearest_centroid("vector", model, dim)
    return df.withColumn("_b", best).withColumn("cluster", F.col("_b.cluster")) \
        .withColumn("distance", F.col("_b.distance")).drop("_b")


def embed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log user's vector: the mean of the saved keyword vectors."""
    return emb.embed_log_users(read_table(spark, data_dir, "search_log"),
                               read_table(spark, data_dir, "keyword_vectors"))


_SUM_AXES = ", ".join(f"sum(k.vector[{i}]) AS s{i}" for i in range(1, DIM + 1))
_MEAN_AXES = ", ".join(f"CASE WHEN n_known > 0 THEN s{i} / n_keywords ELSE 0.0 END"
                       for i in range(1, DIM + 1))

EMBED_USERS_SQL = f"""
WITH {_GOOD_LINES_SQL},
s AS (SELECT p.user_id, count(*) AS n_keywords, count(k.word) AS n_known, {_SUM_AXES}
      FROM pairs p LEFT JOIN keyword_vectors k ON k.word = p.query GROUP BY p.user_id)
SELECT user_id, [{_MEAN_AXES}] AS vector, n_keywords::INTEGER AS n_keywords,
       n_known::INTEGER AS n_known FROM s
"""


def score_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile lines embedded with the saved vectors and labelled by centroid."""
    model = cl.collect_centroids(read_table(spark, data_dir, "centroids"))
    profiles = tf.read_profiles(read_table(spark, data_dir, "profile_lines"))
    vectors = emb.embed_keyword_lists(profiles, read_table(spark, data_dir, "keyword_vectors"),
                                      ["line_id", "user_id"])
    return _label(vectors, model).select("line_id", "user_id", "vector", "cluster", "distance")


def score_log_users(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Rebuild the user vector table from the log and publish it atomically."""
    model = cl.collect_centroids(read_table(spark, data_dir, "centroids"))
    users = emb.embed_log_users(read_table(spark, data_dir, "search_log"),
                                read_table(spark, data_dir, "keyword_vectors"))
    table = _label(users, model).select("user_id", "vector", "cluster")
    path = table_dir or new_work_dir(spark, "user_points")
    version = versioned.publish(table, path)
    return versioned.read_version(spark, path, version)


def fit_keyword_embeddings(spark: SparkSession, data_dir: str,
                           model_dir: str | None = None, seed: int = TRAINING_SEED) -> DataFrame:
    """Learn a 6-dimensional vector for every keyword from users' keyword lists and save them."""
    pairs = cut_lineage(kw.distinct_user_keywords(read_table(spark, data_dir, "search_log"))
                        .select("user_id", "query", "first_seq"))
    embedding = KeywordEmbedding(fit_keyword_vectors(pairs.toDF("owner", "word", "position"), seed))
    embedding.save(model_dir or new_work_dir(spark, "keyword_embedding"))
    reach = pairs.groupBy(F.col("query").alias("word")).agg(F.count(F.lit(1)).alias("n_users"))
    return embedding.vectors.join(reach, "word", "left")


def save_embedding_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Save the keyword vector table as a model, reload it and list it."""
    path = model_dir or new_work_dir(spark, "embedding_model")
    KeywordEmbedding(read_table(spark, data_dir, "keyword_vectors")).save(path)
    loaded = KeywordEmbedding.load(spark, path)
    return loaded.vectors.withColumn("vector_size", F.lit(loaded.vector_size).cast("int"))


def save_cluster_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Save the centroid table as a cluster model, reload it and list it."""
    path = model_dir or new_work_dir(spark, "cluster_model")
    ClusterModel(cl.collect_centroids(read_table(spark, data_dir, "centroids"))).save(spark, path)
    return ClusterModel.load(spark, path).table(spark)


def embedding_clustering_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             seed: int = TRAINING_SEED, k: int = 3) -> DataFrame:
    """Profiles to learned user vectors, K-Means labels and assignment lines.

    Learns keyword vectors from the profile lines, embeds each user as the mean
    of the saved vectors (of its last line if it has several), fits K-Means
    over the users (k=3, seed 1), labels them with the nearest saved centroid,
    keeps one user per vector (the greatest id) and writes assignment lines.
    Both models are saved.
    """
    out = out_dir or new_work_dir(spark, "embedding_clustering")
    profiles = tf.read_profiles(read_table(spark, data_dir, "profile_lines"))
    tokens = profiles.select(F.col("line_id").alias("owner"), F.posexplode("keywords").alias("position", "word"))
    KeywordEmbedding(fit_keyword_vectors(tokens, seed)).save(f"{out}/embedding_model")
    saved = KeywordEmbedding.load(spark, f"{out}/embedding_model")
    lines = emb.embed_keyword_lists(profiles, saved.vectors, ["line_id", "user_id"])
    users = cut_lineage(lines.groupBy("user_id").agg(F.max_by("vector", "line_id").alias("vector")))
    _, centers = cl.fit_kmeans(users, k=k)
    ClusterModel(centers).save(spark, f"{out}/cluster_model")
    labelled = _label(users, ClusterModel.load(spark, f"{out}/cluster_model").centers)
    kept = pts.dedupe_by_vector(labelled.select("user_id", "vector", "cluster"))
    tf.write_assignment_lines(kept, f"{out}/assignments")
    return kept


SCORE_PROFILES_SQL = f"""
WITH prof AS (
  SELECT line_id, split_part(line, chr(9), 1) AS user_id,
         list_filter(string_split(substr(line, position(chr(9) IN line) + 1), ' '), lambda t: t <> '') AS kws
  FROM profile_lines WHERE position(chr(9) IN line) > 0),
tok AS (SELECT line_id, user_id, unnest(kws) AS word FROM prof),
s AS (SELECT t.line_id, t.user_id, count(*) AS n_keywords, count(k.word) AS n_known, {_SUM_AXES}
      FROM tok t LEFT JOIN keyword_vectors k ON k.word = t.word GROUP BY t.line_id, t.user_id),
v AS (SELECT line_id, user_id, [{_MEAN_AXES}] AS vector FROM s
      UNION ALL
      SELECT line_id, user_id, [{", ".join(["0.0"] * DIM)}] FROM prof WHERE len(kws) = 0),
lab AS (SELECT v.*, c.cluster, {"sqrt(" + " + ".join(f"(v.vector[{i}] - c.centroid[{i}]) * (v.vector[{i}] - c.centroid[{i}])" for i in range(1, DIM + 1)) + ")"} AS distance
        FROM v, centroids c),
best AS (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY distance, cluster) AS rn FROM lab)
SELECT line_id, user_id, vector, cluster, distance FROM best WHERE rn = 1
"""


def related_keywords(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every saved keyword, the ``k`` keywords closest in meaning."""
    return related.related_keywords(read_table(spark, data_dir, "keyword_vectors"), k)


def extend_keyword_vectors(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Give new queries a vector from their users and publish the extended table atomically."""
    path = table_dir or new_work_dir(spark, "extended_keyword_vectors")
    extended = emb.extend_vectors(read_table(spark, data_dir, "search_log"), read_table(spark, data_dir, "keyword_vectors"))
    return versioned.read_version(spark, path, versioned.publish(extended, path))


EXTEND_KEYWORD_VECTORS_SQL = f"""
WITH {_GOOD_LINES_SQL},
users AS (SELECT p.user_id, {', '.join(f'avg(k.vector[{i}]) AS u{i}' for i in range(1, 7))}
          FROM pairs p JOIN keyword_vectors k ON k.word = p.query GROUP BY p.user_id)
SELECT word, vector, false AS is_new, NULL::BIGINT AS n_users FROM keyword_vectors
UNION ALL
SELECT p.query, [{', '.join(f'avg(u{i})' for i in range(1, 7))}], true, count(*)
FROM pairs p JOIN users USING (user_id) WHERE p.query NOT IN (SELECT word FROM keyword_vectors) GROUP BY p.query
"""
