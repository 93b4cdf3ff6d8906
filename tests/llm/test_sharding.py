import numpy as np

from featherlens.llm.sharding import count_matrix, hypergeometric, shuffle_into_shards


def test_counts_fill_rows_and_columns_exactly():
    blocks, shards = [100, 0, 37, 5000], [1713, 1712, 1712]
    matrix = np.array(count_matrix(blocks, shards, seed=3))
    assert matrix.sum(axis=1).tolist() == blocks and matrix.sum(axis=0).tolist() == shards


def test_draws_have_the_mean_and_spread_of_the_distribution():
    rng = np.random.default_rng(1)
    draws = np.array([hypergeometric(rng, 300, 700, 100) for _ in range(4000)])
    assert abs(draws.mean() - 30) < 0.4 and abs(draws.var() - 100 * 0.3 * 0.7 * 900 / 999) < 1.5


def test_draws_from_tens_of_billions_of_rows():
    got = hypergeometric(np.random.default_rng(2), 10**10, 3 * 10**10, 4 * 10**6)
    assert abs(got - 10**6) < 10_000


def test_every_row_gets_one_slot(spark, odd_docs, no_docs):
    rows = shuffle_into_shards(odd_docs, 4).collect()
    assert sorted(str(r.text) for r in rows) == sorted(str(r.text) for r in odd_docs.collect())
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (2, 3)
    assert shuffle_into_shards(no_docs, 4).count() == 0


def test_shuffle_is_uniform_over_shards(spark):
    rows = shuffle_into_shards(spark.range(4000), 4).collect()
    low = [r.shard for r in rows if r.id < 1000]
    assert all(180 < low.count(shard) < 320 for shard in range(4))
