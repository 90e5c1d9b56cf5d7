"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "an be cha dor el fi gu ho in ja ke lo mu né or pa ri sö tu va".split()

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    "id row row_key node root count bucket run place site blob kept score tokens length "
    "position content group hot_key_lane a.b"
).split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(rng: random.Random, sentences: int) -> str:
    generated = (
        " ".join(words(rng, rng.randint(5, 14))).capitalize() + "."
        for _ in range(sentences)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in generated).strip()


def edge_case_rows() -> list[tuple]:
    """Return nulls, blanks, a duplicate row, a reused ID, and very long words, lines and texts."""
    rng = random.Random(1)
    duplicate_row = (5, prose(rng, 4))
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, "one"),
        duplicate_row,
        duplicate_row,
        (None, prose(rng, 3)),
        (None, None),
        (None, "one"),
        (6, prose(rng, 2)),
        (6, prose(rng, 5)),
        (-7, "İΣ ß e\u0301 \u00a0漢字 🙂\x00\x1f\r\n<|endoftext|>it's 12"),
        (2**62, prose(rng, 4000)),
        (9, "na" * 10_000),
    ]


def table(spark, rows, schema="doc_id long, text string"):
    """Build a DataFrame from `rows`, spread over several partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def with_clashing_columns(df):
    extra_columns = (
        lit(name).alias(name) for name in CLASHING_NAMES if name not in df.columns
    )
    return df.select("*", *extra_columns)


def read_stored_rows(data_dir, table_name, *columns) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(
        zip(*(arrow_table[column].to_pylist() for column in columns), strict=True)
    )


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def run_corpus_sql(data_dir, statement, **tables) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        for name, rows in tables.items():
            conn.register(name, rows)
        return pa.table(conn.sql(statement))


def min_reachable_nodes(num_nodes: int, edges) -> list[int]:
    """Return the smallest node in each node's connected component, using union-find."""
    parent = list(range(num_nodes))

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]
