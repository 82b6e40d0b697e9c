"""Partitions follow the number of rows, not their compressed size."""

from gridwind.functions.partitions import n_partitions
from gridwind.operators.pairing import usable_pairs
from gridwind.operators.scaling import input_stats
from gridwind.sources.tables import GridTables


def test_number_of_partitions():
    assert [n_partitions(n, 8) for n in (0, 150_000, 5_000_000, 1_000_000_000)] == [1, 2, 25, 5000]


def test_statistics_are_taken_once(spark, sf_small):
    t = GridTables(spark, sf_small)
    first = sorted(map(tuple, input_stats(t).collect()))
    t.field_cells = None
    assert sorted(map(tuple, input_stats(t).collect())) == first
