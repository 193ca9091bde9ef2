"""Helpers for building small test corpora. All texts are synthetic, and any corruption is intentional."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

_LANGUAGES = {
    "en": ("the of and to a in is that it was", "th er ing on wh ly ea ed sh tion"),
    "de": (
        "der die und den von zu das mit sich ist",
        "sch ung keit ei ch ä ver pf tz ü",
    ),
    "nl": (
        "de het een van en dat op te zijn niet",
        "aa ij oo lijk uit heid oe ge tje ui",
    ),
    "fr": ("de la le et les des un du une est", "eau é oi ment aux è ier ç ai eux"),
    "es": ("de la que el en y los se del las", "ción ñ ado rr ll os ez ue ó ja"),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two words",
    "two WORDS",
    "\n\nline\nline\n \n \nline \n",
    "12345 !!! ###",
    "no break spaces\u0085here",
    "nul\x00byte and a literal ▁ mark <s>",
    "😀 日本語のテキスト é İstanbul ß" * 5,
    "a" * 3000,
    "a" * 60,
    "spam " * 400,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(rng: Random, num_words: int, lang: str = "en") -> str:
    stop_words, syllables = (part.split() for part in _LANGUAGES[lang])

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(stop_words)
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    sentences = []
    while num_words > 0:
        length = min(rng.randint(6, 18), num_words)
        sentences.append(
            " ".join(generate_word() for _ in range(length)).capitalize()
            + rng.choice((". ", ". ", ".\n"))
        )
        num_words -= length
    return "".join(sentences).strip()


def generate_junk_text(rng: Random, num_words: int, variant: int) -> str:
    words = split_words(generate_prose(rng, num_words))
    if variant % 3 == 0:
        return " ".join(word + 3 * rng.choice("#*$%&") for word in words)
    if variant % 3 == 1:
        return " ".join(f"{word.upper()}!!" for word in words)
    return " | ".join(word for word in words if len(word) > 5)


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"edit{rng.randrange(50)}"
        ] * rng.randint(0, 2)
    return " ".join(words)


def families(seed: int, count: int = 12, members: int = 12) -> list[str]:
    """Generate near-duplicate clusters with varying edit distances and chained edits. Most texts share a header."""
    rng, texts = Random(seed), []
    header = generate_prose(rng, 14)
    for _ in range(count):
        cluster = [
            f"{header}\n" * (rng.random() < 0.7)
            + generate_prose(rng, rng.choice((8, 40, 150)), "fr")
        ]
        for _ in range(rng.randint(0, members)):
            cluster.append(
                apply_random_edits(rng, rng.choice(cluster), rng.randint(0, 3))
            )
        texts += cluster
    rng.shuffle(texts)
    return texts


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(
        [(index, text, "en", "web") for index, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def find_components(count: int, edges: Sequence[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest index in its connected component."""
    labels = list(range(count))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    return labels


def query_documents(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the ``documents`` table in ``data_dir`` and return its rows."""
    table_path = Path(data_dir) / "documents.parquet"
    files = table_path / "*.parquet" if table_path.is_dir() else table_path
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT doc_id, text, source FROM '{files}'"
        )
        return connection.execute(sql).fetchall()
