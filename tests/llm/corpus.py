"""Small test corpora and Python reference checks. All texts, addresses and keys are synthetic."""

import random
import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "12 34",
    "A\N{NO-BREAK SPACE}b\x85c\x1fd\N{LINE SEPARATOR}e É é",
    "\N{ZERO WIDTH NO-BREAK SPACE}\N{WINE GLASS} \x00 e\N{COMBINING ACUTE ACCENT} 酒 İ",
    "x" * 70_000,
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    block blocks component component_id copies doc id kept key label labels languages length line
    n_words pool root score size spans start target text_key verdict weight
""".split()


def generate_text(seed: int, n_words: int = 60) -> str:
    """Generate random words specific to the seed, with a stop word in every third position."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "and", "to", "in"])
            if n % 3 == 2
            else "".join(
                rng.choice("bcdfglmnprstv") + rng.choice("aeiou") for _ in range(3)
            )
        )
        for n in range(n_words)
    )


def mutate_text(text: str, rng: random.Random, fraction: float) -> str:
    """Alter or drop roughly `fraction` of the words, using a small set of recurring edits."""
    mutated_words = (
        rng.choice([word + "s", "a", ""]) if rng.random() < fraction else word
        for word in text.split(" ")
    )
    return " ".join(filter(None, mutated_words))


def documents(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from records of id, text and, optionally, language and source."""
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in records], SCHEMA
    )
    return spark.createDataFrame(table).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    )


def supplied(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_components(
    sets: Mapping[Hashable, set], min_percent: int, is_candidate=lambda *keys: True
) -> dict:
    """Map each key to the smallest key in its connected component.

    A candidate pair is connected if its Jaccard similarity is at least `min_percent` percent.
    """
    parents = {key: key for key in sets}

    def find(key):
        while parents[key] != key:
            key = parents[key]
        return key

    inverted_index = defaultdict(list)
    for key, items in sets.items():
        for other_key, overlap in Counter(
            k for item in items for k in inverted_index[item]
        ).items():
            union_size = len(items) + len(sets[other_key]) - overlap
            if 100 * overlap >= min_percent * union_size and is_candidate(
                key, other_key
            ):
                low, high = sorted([find(key), find(other_key)])
                parents[high] = low
        for item in items:
            inverted_index[item].append(key)
    return {key: find(key) for key in sets}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
