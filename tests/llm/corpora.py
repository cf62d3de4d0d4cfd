"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' internal columns or are hard for Spark to resolve.
CONFLICTING_COLUMNS = """size rank row row_key row_hash copies kept score count group digest words start
    length ids offset shard slot block root a b TEXT Doc_ID dotted.name _column_0 size""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return [word.encode().lower().decode() for word in split_words(text)]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random words, with almost no n-gram overlap between seeds."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo wu en ar".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    )
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def make_document(doc_id, text, lang="en", source="web") -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_documents(texts) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_documents_df(
    spark: SparkSession, rows: list[dict], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``rows``, with all ``CONFLICTING_COLUMNS`` added."""
    docs = spark.createDataFrame(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)
    ).repartition(num_partitions)
    return docs.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


EDGE_CASE_ROWS = [
    make_document(1, generate_text(1, 80)),
    make_document(1, generate_text(1, 80)),
    make_document(2, generate_text(1, 80).replace(" ", " \t"), source=None),
    make_document(3, None, lang=None, source=None),
    make_document(4, ""),
    make_document(5, " \n\t\x0b\x0c\r "),
    make_document(6, generate_text(6, 40), source="books"),
    make_document(6, generate_text(7, 40), source="books"),
    make_document(None, generate_text(6, 40), lang=None),
    make_document(None, generate_text(8, 30), source=""),
    make_document(None, None, lang=None, source=None),
    make_document(-(2**63), "Two words"),
    make_document(2**63 - 1, "two WORDS"),
    make_document(
        7,
        "Ünï\xa0cödé \u2003 日本語の文章 😀 it's <|endoftext|>  a\x00b\x1c",
        source="é",
    ),
    make_document(8, generate_text(9, 60_000), source="books"),
]
