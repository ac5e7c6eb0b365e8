"""User vectors, profile scoring, model persistence and training laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from helpers import assert_matches_sql, duck

from searchkin.operators import clustering as cl
from searchkin.plans import embedding as plans
from searchkin.plans import keywords as kwplans
from searchkin.session import new_work_dir
from searchkin.sources import textfiles as tf
from searchkin.sources.models import KeywordEmbedding
from searchkin.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_embed_users(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(plans.embed_users(spark, data_dir), plans.EMBED_USERS_SQL, data_dir)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_score_profiles(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(plans.score_profiles(spark, data_dir), plans.SCORE_PROFILES_SQL, data_dir)


def test_score_log_users_publishes_labelled_vectors(spark, sf001):
    out = plans.score_log_users(spark, sf001).collect()
    expected = {r[0]: r[1] for r in duck(sf001).execute(plans.EMBED_USERS_SQL).fetchall()}
    model = cl.collect_centroids(read_table(spark, sf001, "centroids"))
    assert {r.user_id for r in out} == set(expected)
    for r in out:
        assert np.allclose(r.vector, expected[r.user_id], atol=1e-15)
        d = [math.dist(r.vector, c) for _, c in model]
        assert r.cluster == int(np.argmin(d))


def test_save_embedding_model_round_trip(spark, sf001):
    out = {r.word: (r.vector, r.vector_size) for r in plans.save_embedding_model(spark, sf001).collect()}
    src = {r.word: r.vector for r in read_table(spark, sf001, "keyword_vectors").collect()}
    assert set(out) == set(src)
    assert all(out[w][0] == src[w] and out[w][1] == 6 for w in src)


def test_embedding_model_refuses_overwrite(spark, sf0001):
    path = new_work_dir(spark, "test_model")
    emb = KeywordEmbedding(read_table(spark, sf0001, "keyword_vectors"))
    emb.save(path)
    with pytest.raises(Exception):
        emb.save(path)
    emb.save(path, overwrite=True)


def test_save_cluster_model_round_trip(spark, sf001):
    out = sorted(tuple(r) for r in plans.save_cluster_model(spark, sf001).collect())
    src = sorted((r.cluster, r.centroid) for r in read_table(spark, sf001, "centroids").collect())
    assert out == src


def test_fit_keyword_embeddings_laws(spark, sf0001):
    out = plans.fit_keyword_embeddings(spark, sf0001).collect()
    vocab = duck(sf0001).execute(kwplans.KEYWORD_VOCABULARY_SQL).fetchall()
    assert {r.word: r.n_users for r in out} == {w: n for w, n, _ in vocab}
    assert all(len(r.vector) == 6 and all(math.isfinite(x) for x in r.vector) for r in out)
    again = {r.word: r.vector for r in plans.fit_keyword_embeddings(spark, sf0001).collect()}
    assert all(again[r.word] == r.vector for r in out)


def test_embedding_clustering_job_laws(spark, sf0001):
    out_dir = new_work_dir(spark, "test_emb_job")
    out = plans.embedding_clustering_job(spark, sf0001, out_dir).collect()
    saved = {r.word: r.vector for r in KeywordEmbedding.load(spark, f"{out_dir}/embedding_model").vectors.collect()}
    from searchkin.sources.models import ClusterModel
    centers = ClusterModel.load(spark, f"{out_dir}/cluster_model").centers
    profiles = tf.read_profiles(read_table(spark, sf0001, "profile_lines")).collect()
    by_user = {p.user_id: p.keywords for p in profiles}
    assert len({tuple(r.vector) for r in out}) == len(out)
    assert sum(r.group_size for r in out) == len(profiles)
    for r in out:
        kws = by_user[r.user_id]
        mean = np.mean([saved[k] for k in kws], axis=0) if kws else np.zeros(6)
        assert np.allclose(r.vector, mean, atol=1e-12)
        d = [math.dist(r.vector, c) for _, c in centers]
        assert r.cluster == int(np.argmin(d))
    lines = spark.read.text(f"{out_dir}/assignments").count()
    assert lines == len(out)


def test_clustering_job_has_one_row_per_user(spark, tmp_path):
    lines = [(i, "part-0", f"user{i % 6}\t word{i} word{i % 4}") for i in range(12)]
    spark.createDataFrame(lines, "line_id long, source_file string, line string").write.parquet(f"{tmp_path}/profile_lines.parquet")
    found = [r.user_id for r in plans.embedding_clustering_job(spark, str(tmp_path)).collect()]
    assert sorted(found) == [f"user{i}" for i in range(6)]
