"""Helpers for building small test corpora. All texts, labels and addresses are synthetic."""

import hashlib
import random
import tracemalloc

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "re", "so", "pe"],
    "bb": ["sch", "ung", "ver", "ber", "über", "keit", "ach", "zu"],
    "cc": ["eau", "oi", "qué", "ment", "ç", "elle", "aux", "on"],
}

# Null, empty, whitespace-only, non-alphabetic, single-letter, multi-line, non-BMP and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "12 + 34 = ?",
    "x",
    "a\n\nb\r\n",
    "🎁 İ ß\0",
    "kalo mi " * 60_000,
]

# Column names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key row site page lines count lane hot_key n_lanes fingerprint root copy serial first words "
    "place score prediction rejected stays boilerplate matches picked chances metadata stratum "
    "host path rule template segments bad ids all"
).split()


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    """Generate `n_words` random words in a synthetic language."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_document(doc_id, text, lang="aa", source="site"):
    """Build a row of the documents table."""
    return doc_id, text, lang, source, None if text is None else len(text)


def rows_to_arrow(rows, schema=DOCUMENTS_SCHEMA):
    """Convert row tuples to an Arrow table."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark, rows):
    """Create a documents DataFrame from row tuples or texts. A text's index is its `doc_id`."""
    rows = [
        row if isinstance(row, tuple) else make_document(i, row)
        for i, row in enumerate(rows)
    ]
    return spark.createDataFrame(rows_to_arrow(rows))


def frame(spark, rows, **column_types):
    """Create a DataFrame whose schema is given as column names mapped to Arrow types."""
    return spark.createDataFrame(rows_to_arrow(rows, pa.schema(column_types)))


def make_edge_case_rows():
    """Return two identical rows per edge-case text, plus rows with nulls in the other columns."""
    rows = [make_document(i, text) for i, text in enumerate(EDGE_CASE_TEXTS)] * 2
    return rows + [(None, text, None, None, None) for text in ("mi", None)]


def add_conflicting_columns(df):
    """Add columns whose names collide with the operators' intermediate columns."""
    return df.selectExpr(
        "*",
        *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS),
        "map(1, 2) AS `a.b`",
    )


def sha256_hex(*parts):
    """Return the SHA-256 hex digest of the concatenated strings."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def measure_peak_memory(func):
    """Return the peak bytes allocated by Python and NumPy while `func` runs."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def no_broadcast_session(spark):
    """Create a session that uses multi-partition shuffle joins, as it would on large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session
