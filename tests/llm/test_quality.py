"""The weak-label model on counted votes, and the classifier against held-out labels."""

import os

import numpy as np
import pytest

from quarry.llm.quality import LABELLERS, fit_weak_labels, drop_poor_documents, score_quality


def test_accuracies_are_recovered():
    rng = np.random.default_rng(1)
    good = rng.random(40_000) < 0.8
    right = np.linspace(0.75, 0.95, len(LABELLERS))
    votes = np.where(rng.random((len(good), len(right))) < right, good[:, None], ~good[:, None]).astype(int)
    votes[rng.random(votes.shape) < 0.3] = 2
    patterns, counts = np.unique(votes @ 3 ** np.arange(len(right)), return_counts=True)
    labels = fit_weak_labels(patterns, counts)
    assert labels.good_share == pytest.approx(0.8, abs=0.03)
    assert list(labels.accuracies().values()) == pytest.approx(list(right), abs=0.03)


def test_held_out_labels(spark, data_root):
    """The labels take no part in the training."""
    folder = os.path.join(data_root, "sf0.1")
    rows = score_quality(spark.read.parquet(f"{folder}/documents.parquet"), keep=["doc_id"]).collect()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    kept = [r.good for r in rows if labels.get(r.doc_id) == 1]
    junk = [r.good for r in rows if labels.get(r.doc_id) == 0]
    assert np.mean(kept) > 0.99
    assert np.mean(junk) < 0.15


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 3), (2, "", 4), (3, " \n", 5), (4, "A plain line of text.", 6)] * 2,
                                 "doc_id INT, text STRING, quality INT")
    assert score_quality(docs).filter("quality > 0").count() == 2
    kept = drop_poor_documents(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.quality for r in kept.collect()} <= {6}
    assert score_quality(docs.limit(0)).count() == 0
