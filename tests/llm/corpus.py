"""Small test corpora. All texts are synthetic, and some are deliberate edge cases."""

import random

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "x",
    "12 345 !!! ...",
    "Tabs\tand\r\nbreaks\n\n  and   runs  ",
    "İstanbul \N{KELVIN SIGN} ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} a\N{NO-BREAK SPACE} b \N{IDEOGRAPHIC SPACE} c",
    "日本語のテキスト 🙂🙂 \x00 nul\x7f \x1c \x85 end",
    "it's we'll <|endoftext|> don't<|startoftext|> <s> </s>",
    "y" * 3000,
]

# Column names that operators also use internally.
CONFLICTING_COLUMNS = (
    "score",
    "ids",
    "words",
    "set",
    "length",
    "row",
    "part",
    "key",
    "count",
    "vector",
    "digest",
    "labels",
    "toxic",
    "component_id",
    "language",
    "c0",
    "a.b",
)


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, lang) rows, with `CONFLICTING_COLUMNS` appended."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark, table).repartition(num_partitions)


def embeddings(spark, rows):
    """Create a DataFrame from (vec_id, embedding) rows, with `CONFLICTING_COLUMNS` appended."""
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark, table).repartition(3)


def with_conflicting_columns(spark, table):
    """Convert an Arrow table to a DataFrame, adding columns that test operators for name collisions."""
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table)


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables=("ka", "lo", "mi", "ren", "tu", "sha", "vo", "el"),
) -> str:
    """Generate random text in a synthetic language built from the given syllables."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
