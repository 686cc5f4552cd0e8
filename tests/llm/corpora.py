"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

SYLLABLES = "th er on an re in ed st ou ing tion ble ly ha ti or es wh sh ea nd nt at en".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    " leading and trailing ",
    "no\xa0break\u2003em\x1cseparator\x85next",
    "nul\x00byte \x00\x00",
    "ÉCOLE École école İstanbul ΟΔΟΣ straße",
    "e\u0301 \u0301 é 👩\u200d👧 漢字 \ufeffmark",
]

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "block identity packed row key size weight target epochs copies kept spans n_words n_tokens "
    "ids decoded fingerprint content group root node host winners left _block col a.b"
).split()


def create_padded_df(
    spark: SparkSession, rows: list[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame from ``rows``, padding missing fields with nulls."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def add_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return docs_df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_documents(data_dir: str) -> list[Document]:
    """Read (ID, text) pairs from the documents table in ``data_dir``."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate text from random syllables that compresses about as well as real prose."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, delete or duplicate words in ``text``."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[generate_prose(rng, 1)], [], [words[index]] * 2]
        )
    return " ".join(words)


def generate_corpus_with_duplicates(seed: int) -> list[Document]:
    """Generate exact duplicates, near-duplicate chains, shared passages and periodic texts.

    Document IDs are assigned in random order.
    """
    rng = random.Random(seed)
    shared_passage = generate_prose(rng, 60)
    base_text = generate_prose(rng, 120)
    texts = [generate_prose(rng, rng.randint(1, 200)) for _ in range(40)]
    texts += [texts[0]] * 5 + [texts[1].upper(), texts[2].replace(" ", "\n ")]
    texts += [apply_random_edits(rng, base_text, rng.randint(0, 6)) for _ in range(60)]
    texts += [
        f"{generate_prose(rng, rng.randint(0, 30))} {shared_passage} {generate_prose(rng, 9)}"
        for _ in range(30)
    ]
    chain_text = generate_prose(rng, 100)
    for _ in range(20):
        texts.append(chain_text := apply_random_edits(rng, chain_text, 2))
    repeated_text = generate_prose(rng, 40)
    texts += [
        f"{repeated_text} between {repeated_text}",
        "ab " * 300,
        "a" * 450,
        "é" * 170,
        *EDGE_CASE_TEXTS * 2,
    ]
    return list(zip(rng.sample(range(-50, 10**6), len(texts) - 1) + [-(2**63)], texts))
