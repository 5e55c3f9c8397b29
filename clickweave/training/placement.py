"""Locality-aware assignment of users and nodes to tasks, so that many pairs have their user and node co-located.

Similar users interact with the same nodes. Label propagation (Raghavan et al., 2007) on a bounded sample of histories
partitions the frequent nodes across tasks. Each user is then assigned to the task with most of their nodes, and each
node to the task with most of its users, subject to capacity. Every pair is assigned: the sample affects only how many
vectors must be shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.arrays import sort_table
from clickweave.functions.columns import PAIR_COLUMNS, seeded_uniform
from clickweave.operators.skew import KeyLoad, hash_to_block, bounded_join, lookup_join
from clickweave.sources.files import TempFolderManager
from clickweave.sources.scratch import store

# Approximate number of sampled pairs. It is reduced if one score per pair and task would exceed _MAX_SCORES.
_SAMPLE_PAIRS = 500_000
_MAX_SCORES = 16_000_000
# Longer histories and rarer nodes carry little signal about user preferences.
_MAX_HISTORY = 1_000
_MIN_SAMPLED_USERS = 8
_N_SWEEPS = 20
_BALANCING_IDS = 5_000
_BALANCING_STEPS = 30
# Storing and solving a vector costs about as much as this many pairs.
_LOAD_PER_ID = 8
# Task capacity as a multiple of the mean load. Ids beyond it are reassigned.
_MAX_LOAD_FACTOR = 1.15


def assign_pairs_to_tasks(
    pairs: DataFrame,
    user_load: KeyLoad,
    node_load: KeyLoad,
    n_tasks: int,
    owner: TempFolderManager,
) -> tuple[DataFrame, DataFrame]:
    """Return ``pairs`` with ``cookie_task`` and ``node_task`` columns, and the distinct nodes with their ``node_task``.

    ``pairs`` is read more than once. The results remain valid until ``owner`` removes its tables.
    """
    frequent_nodes = _assign_frequent_nodes(pairs, user_load.total, n_tasks)
    votes = pairs.join(
        F.broadcast(frequent_nodes), F.xxhash64("node") == F.col("node_hash"), "left"
    )
    pairs = bounded_join(
        pairs,
        _assign_ids_to_tasks(votes, "cookie", n_tasks, owner),
        user_load.n_keys,
        "cookie",
    )
    node_tasks = _assign_ids_to_tasks(
        pairs.withColumnRenamed("cookie_task", "choice"), "node", n_tasks, owner
    )
    return bounded_join(pairs, node_tasks, node_load.n_keys, "node"), node_tasks


def _assign_frequent_nodes(pairs: DataFrame, n_pairs: int, n_tasks: int) -> DataFrame:
    """Return the ``node_hash`` and preferred task (``choice``) of each node that is frequent in the sample."""
    fraction = min(_SAMPLE_PAIRS, _MAX_SCORES // n_tasks) / max(1, n_pairs)
    sampled_pairs = pairs.where(seeded_uniform(0, "tastes", "cookie") < fraction)
    sampled_pairs = sampled_pairs.select(
        *(F.xxhash64(key).alias(key) for key in PAIR_COLUMNS)
    )
    eligible_users = (
        sampled_pairs.groupBy("cookie").count().where(F.col("count") <= _MAX_HISTORY)
    )
    sample = sort_table(
        lookup_join(sampled_pairs, eligible_users, "cookie", "left_semi").toArrow(),
        *PAIR_COLUMNS,
    )
    _, nodes, n_users = np.unique(
        sample["node"], return_inverse=True, return_counts=True
    )
    sample = sample.filter(n_users[nodes] >= _MIN_SAMPLED_USERS)
    (_, users), (hashes, nodes) = (
        np.unique(sample[key], return_inverse=True) for key in PAIR_COLUMNS
    )

    rng = np.random.default_rng(0)
    labels = rng.integers(n_tasks, size=len(hashes))
    for _ in range(_N_SWEEPS if len(hashes) else 0):
        labels = _balanced_majority_vote(
            nodes,
            _balanced_majority_vote(users, labels[nodes], n_tasks, rng)[users],
            n_tasks,
            rng,
        )
    return pairs.sparkSession.createDataFrame(
        pa.table({"node_hash": hashes, "choice": labels.astype(np.int32)})
    )


def _balanced_majority_vote(
    ids: np.ndarray, votes: np.ndarray, n_tasks: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the task with the highest vote share for each id, after subtracting a load-balancing penalty."""
    counts = np.bincount(
        ids * n_tasks + votes, minlength=(ids.max() + 1) * n_tasks
    ).reshape(-1, n_tasks)
    degrees = counts.sum(axis=1)
    scores = counts / degrees[:, None] + 0.02 * rng.random(counts.shape)
    subsample = slice(None, None, max(1, len(scores) // _BALANCING_IDS))
    penalties = np.zeros(n_tasks)
    loads = np.minimum(degrees[subsample], _MAX_HISTORY)
    for step in range(_BALANCING_STEPS):
        load_factors = (
            np.bincount((scores[subsample] - penalties).argmax(axis=1), loads, n_tasks)
            * n_tasks
            / loads.sum()
        )
        penalties += 0.4 / (8 + step) * np.minimum(load_factors - 1, 1)
    return (scores - penalties).argmax(axis=1)


def _assign_ids_to_tasks(
    votes: DataFrame, key: str, n_tasks: int, owner: TempFolderManager
) -> DataFrame:
    """Assign each id to its most frequent ``choice``.

    Ids without a choice, and the overflow from full tasks, go to tasks with spare capacity.
    """
    vote_score = F.when(F.isnull("choice"), 0).otherwise(
        F.col("count") + seeded_uniform(0, "tie", key, "choice")
    )
    load = F.least(F.sum("count"), F.lit(_MAX_HISTORY)) + _LOAD_PER_ID
    counts = votes.groupBy(key, "choice").count()
    preferences = store(
        counts.groupBy(key).agg(
            F.max_by("choice", vote_score).alias("choice"), load.alias("load")
        ),
        owner,
    )

    requested_load = dict(preferences.groupBy("choice").sum("load").collect())
    load_factors = (
        np.array([requested_load.get(task, 0) for task in range(n_tasks)])
        * n_tasks
        / max(1, sum(requested_load.values()))
    )
    acceptance_rates = _MAX_LOAD_FACTOR / np.maximum(load_factors, _MAX_LOAD_FACTOR)
    fallback_tasks = np.repeat(
        np.arange(n_tasks),
        np.ceil(32 * np.maximum(_MAX_LOAD_FACTOR - load_factors, 0)).astype(int),
    )
    is_accepted = seeded_uniform(0, "admission", key) < F.get(
        F.lit(acceptance_rates.tolist()), "choice"
    )
    task = F.when(is_accepted, F.col("choice")).otherwise(
        F.lit(fallback_tasks.tolist())[hash_to_block(key, len(fallback_tasks))]
    )
    return preferences.select(key, task.alias(f"{key}_task"))
