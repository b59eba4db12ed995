"""Test documents. All texts, insults and credentials are synthetic."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])

# Names that collide with the operators' internal columns, plus some that need special quoting.
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "key",
    "size",
    "range",
    "digest",
    "spans",
    "turn",
    "a.b",
    "x`y z",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "É é é \u2003 \xa0 \x00 \x1c \U0001f600 İ ß \ufeff",
    "it's 12,345 <|endoftext|> <|startoftext|>!  \n\n  trailing  ",
]


def generate_text(rng: random.Random, words: int) -> str:
    syllables = [
        "ka",
        "lo",
        "mi",
        "ré",
        "tu",
        "son",
        "ver",
        "ü",
        "da",
        "pen",
        "ix",
        "bo",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def make_documents_df(spark, rows, clashing: bool = False):
    """Create a DataFrame with up to three partitions from ``(doc_id, text)`` pairs."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    for name in CONFLICTING_COLUMNS if clashing else []:
        values = [None if i % 3 else name for i in range(len(table))]
        table = table.append_column(name, pa.array(values, pa.string()))
    return spark.createDataFrame(table).coalesce(3)


def with_edge_case_rows(texts):
    """Assign IDs to the given and edge-case texts, then add a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under a used id"),
        (None, "a text without an id"),
    ]


def sort_rows(rows):
    return sorted((tuple(row) for row in rows), key=repr)


def find_connected_components(num_nodes: int, edges) -> list[set[int]]:
    """Return the connected component of each node in the undirected graph defined by ``edges``."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components
