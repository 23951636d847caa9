"""Synthetic test documents and reference implementations for checking results."""

import re
import string
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from rankshelf.session import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
COMMON_WORDS = {
    "en": "the of and to in is that for with as on it".split(),
    "de": "der die und in den von zu das".split(),
}
SYLLABLES = "ka lo mi ne ru sa ti vo be da fu gi".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "Two  WORDS",
    "É é\xa0É 😀 шапка 帽子\0",
    "\n\na\n\na\n \n \n",
    "a " * 9,
]
TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(TO_LOWER))


def prose(rng: Random, n_words: int, lang: str = "en") -> str:
    """Generate sentences of random pseudowords mixed with stop words from `lang`."""
    words = []
    for i in range(n_words):
        pseudoword = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))
        word = rng.choice(COMMON_WORDS[lang]) if rng.random() < 0.35 else pseudoword
        words.append(
            word.capitalize() if i % 12 == 0 else f"{word}." if i % 12 == 11 else word
        )
    return " ".join(words)


def documents(spark, texts, lang="en", source="web"):
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return create_local_df(
        spark,
        [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df, *names: str):
    """Add columns whose names need special handling or collide with internal columns. Each holds its own name."""
    return df.selectExpr(
        "*", *[f"'{name}' as `{name}`" for name in ("a.b", "count", *names)]
    )


def write_corpus(data_dir: Path, docs=(), labels=(), pages=(), embeddings=()) -> str:
    """Write the corpus tables to `data_dir` as Parquet and return its path."""
    string_type, long_type = pa.string(), pa.int64()
    tables = {
        "documents": (
            docs,
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
            },
        ),
        "labels": (
            labels,
            {"doc_id": long_type, "quality": pa.int32(), "toxic": pa.int32()},
        ),
        "pages": (
            pages,
            {"page_id": long_type, "url": string_type, "html": string_type},
        ),
        "embeddings": (
            embeddings,
            {
                "vec_id": long_type,
                "embedding": pa.list_(pa.float32()),
                "label": pa.int32(),
            },
        ),
    }
    for name, (rows, fields) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(fields, row)) for row in rows], pa.schema(fields)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find(src), find(dst)))
        parent[max_root] = min_root
    return {node: find(node) for node in parent}
