from __future__ import annotations

from collections import Counter
from itertools import groupby, pairwise, product
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tillhouse.llm.hilbert_shards import (
    assign_shards,
    hilbert_index,
    quantise,
    shard_manifest,
    write_shards,
)
from tillhouse.llm.ordering import with_exclusive_prefix_sums


@pytest.fixture(scope="module")
def skewed(spark):
    rng = Random(13)
    sources = ("hot", "hot", "a", "b", None)
    rows = [
        (n // 2, rng.choice(sources), rng.choice((None, 5, rng.randrange(900))))
        for n in range(1003)
    ]
    return spark.createDataFrame(rows, "doc_id long, source string, size long")


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2), (6, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    grid = spark.createDataFrame(list(product(range(1 << bits), repeat=dimensions)))
    path = sorted(
        grid.select(hilbert_index(list(map(F.col, grid.columns)), bits), "*").collect()
    )
    assert [row[0] for row in path] == list(range(1 << bits * dimensions))
    assert all(
        sum(abs(a - b) for a, b in zip(prev[1:], curr[1:], strict=True)) == 1
        for prev, curr in pairwise(path)
    )


def test_quantise_uses_exact_ranks(spark):
    df = spark.createDataFrame(
        [(None,)] * 2 + [("a",)] * 4 + [("b",), ("c",)], "name string"
    )
    cells = df.select("name", quantise(df, "name", 3)).distinct()
    assert_same_rows(cells, [(None, 1), ("a", 4), ("b", 6), ("c", 7)])


def test_prefix_sums_match_window_function(spark, skewed, no_broadcasts):
    window_spec = "PARTITION BY source ORDER BY size, doc_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    actual = with_exclusive_prefix_sums(
        skewed, ["size", "doc_id"], {"before": F.col("size")}, within=["source"]
    )
    assert_same_rows(
        actual, skewed.selectExpr("*", f"coalesce(sum(size) OVER ({window_spec}), 0)")
    )


@pytest.mark.parametrize("weight", [None, "size"])
def test_shards_are_balanced_curve_ranges_with_contiguous_slots(skewed, weight):
    sharded_df = assign_shards(
        skewed, ["source", "size"], 7, weight, ties=["doc_id", "size"]
    )
    rows = sharded_df.orderBy("shard", "slot").collect()
    assert Counter(row[:3] for row in rows) == Counter(map(tuple, skewed.collect()))
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)
    shards = [
        list(shard_rows) for _, shard_rows in groupby(rows, lambda row: row.shard)
    ]
    assert len(shards) == 7 and all(
        [row.slot for row in shard] == list(range(len(shard))) for shard in shards
    )
    loads = [sum(row.size or 0 if weight else 1 for row in shard) for shard in shards]
    assert all(abs(load - sum(loads) / 7) < (900 if weight else 1) for load in loads)


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    grid = spark.range(4096).selectExpr(
        "id AS doc_id", "id % 64 AS x", "pow(2, id div 64) AS y"
    )
    sharded_df = assign_shards(grid, ["x", "y"], 16)
    manifest = shard_manifest(sharded_df, ["x", "y"])
    assert [
        manifest.filter(f"8 BETWEEN {name}.min AND {name}.max").count() for name in "xy"
    ] == [4, 4]

    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=64)
    tables = [
        pq.ParquetFile(path).read()
        for path in (tmp_path / "shards").glob("shard=*/*.parquet")
    ]
    assert len(tables) == 64 and all(
        len(table["x"].unique()) == len(table["y"].unique()) == 8 for table in tables
    )
