"""Tests for the serialized size and integrity of shuffled messages."""

import pickle

import numpy as np
from pyspark import RDD

from clickweave.training.parcels import delivered


def test_shuffle_compresses_gradients_losslessly(spark, monkeypatch):
    gradients = np.random.default_rng(0).normal(size=(5_000, 30)).astype(np.float32)
    gradients[0, :3] = np.nan, -0.0, np.inf
    arrays = [
        np.arange(5_000) * 7,
        gradients,
        gradients[:100].T,
        gradients[:0],
        np.array([0.5]),
    ]
    sizes = []

    def record_shuffle_sizes(keyed_rdd, *args, partition_by=RDD.partitionBy):
        sizes.extend(keyed_rdd.map(pickle.dumps).map(len).collect())
        return partition_by(keyed_rdd, *args)

    monkeypatch.setattr(RDD, "partitionBy", record_shuffle_sizes)
    messages = spark.sparkContext.parallelize([("gradients", 1, 0, 0, arrays)], 1)
    ((task, (*header, received)),) = delivered(messages, 2).collect()
    assert (task, header) == (1, ["gradients", 1, 0, 0])
    assert [(a.dtype, a.shape, a.tobytes()) for a in received] == [
        (a.dtype, a.shape, a.tobytes()) for a in arrays
    ]
    assert sum(sizes) < 0.9 * gradients.nbytes
