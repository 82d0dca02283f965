"""Small corpora for tests. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "!?",
    "42",
    "x",
    "ÉKİ  \U0001f3be\x00é",
    "two\x0bwords",
]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "document words word start size key count found kept site line tokens features spans removed_lines".split()

_SYLLABLES = "ba de ki lo mu na pe ri so tu va ze".split()


def generate_text(seed: int, num_words: int, syllables: list[str] = _SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_document_rows(
    texts: list[str | None], first_id: int = 0, **columns
) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, **columns}
        for doc_id, text in enumerate(texts, first_id)
    ]


def documents(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a documents DataFrame from the rows, adding every column in ``CONFLICTING_COLUMNS``."""
    docs_df = spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).coalesce(2)
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("own")))


def write_corpus(
    output_dir, rows: list[dict], toxic_labels: dict[int, int], items: list[str]
) -> str:
    """Write the ``documents``, ``labels`` and ``benchmark`` tables to ``output_dir`` as Parquet."""
    tables = {
        "documents": pa.Table.from_pylist(rows, SCHEMA),
        "labels": pa.table(
            {
                "doc_id": pa.array(toxic_labels.keys(), "int64"),
                "toxic": pa.array(toxic_labels.values(), "int32"),
            }
        ),
        "benchmark": pa.table(
            {
                "item_id": pa.array(range(len(items)), "int64"),
                "text": pa.array(items, "string"),
            }
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def components(nodes, edges) -> dict:
    """Map each node ID to the minimum ID in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
