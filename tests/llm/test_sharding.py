import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

from editpulse.llm import queries
from editpulse.llm.sharding import assign_shards, write_shards
from editpulse.session import SHUFFLE_PARTITIONS, configured
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_rows
from tests.llm.corpora import (
    edge_case_rows,
    read_stored_rows,
    table,
    with_clashing_columns,
)

SCHEMA = "doc_id long, source string"
MIXTURE = {"hot": 1000, "large": 600, None: 333, "small": 70}
ROWS = list(enumerate(Counter(MIXTURE).elements()))


def assert_balanced_and_contiguous(assignments, num_shards):
    slots = defaultdict(list)
    for shard, slot in sorted(assignments):
        slots[shard].append(slot)
    assert set(slots) <= set(range(num_shards))
    sizes = [len(slots[shard]) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots.values()
    )


def test_each_shard_and_its_first_half_are_stratified_by_source(spark):
    rows = collect_rows(assign_shards(table(spark, ROWS, SCHEMA), 7))
    assert_balanced_and_contiguous([row[2:] for row in rows], 7)
    for shard in range(7):
        for slot_limit in (143, 300):
            counts = Counter(
                row[1] for row in rows if row[2] == shard and row[3] < slot_limit
            )
            for source, size in MIXTURE.items():
                assert abs(counts[source] - counts.total() * size / len(ROWS)) < 2


def test_assignment_depends_on_seed_but_not_row_order_or_partitioning(spark):
    baseline = collect_sorted_rows(assign_shards(table(spark, ROWS, SCHEMA), 4))
    with configured(spark, {SHUFFLE_PARTITIONS: "3"}):
        assert (
            collect_sorted_rows(assign_shards(table(spark, ROWS[::-1], SCHEMA), 4))
            == baseline
        )
    assert (
        collect_sorted_rows(assign_shards(table(spark, ROWS, SCHEMA), 4, seed=1))
        != baseline
    )


def test_single_row_sources_are_distributed_across_all_shards(spark):
    rows = [(n, "hot" if n % 3 else f"single {n}") for n in range(1200)]
    singletons = assign_shards(table(spark, rows, SCHEMA), 4).filter("source != 'hot'")
    assert all(
        70 < count < 130
        for _, count in collect_rows(singletons.groupBy("shard").count())
    )


def test_preserves_columns_of_edge_case_rows(spark):
    docs = with_clashing_columns(table(spark, edge_case_rows())).withColumn(
        "source", col("doc_id") % 2
    )
    sharded = assign_shards(docs.withColumn("SHARD", lit("old")), 16).toArrow()
    assert_same_rows(sharded.drop_columns(["shard", "slot"]), docs)
    assert_balanced_and_contiguous(collect_rows(sharded.select(["shard", "slot"])), 16)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(table(spark, [], SCHEMA), 3).count() == 0


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(table(spark, ROWS[:100], SCHEMA), 2), str(tmp_path / "shards")
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [slot for x in files for slot in pq.read_table(x)["slot"].to_pylist()] == [
        *range(50)
    ]


def test_query_shards_every_document_with_size_and_checksum(spark, sample_dir):
    result = queries.shard_slots(spark, sample_dir).toArrow()
    texts = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (n, len(x.encode()) + 1, zlib.crc32(x.encode()), "rows", None) for n, x in texts
    ]
    assert_same_rows(result.drop_columns(["shard", "slot"]), expected)
    assert_balanced_and_contiguous(collect_rows(result.select(["shard", "slot"])), 16)
