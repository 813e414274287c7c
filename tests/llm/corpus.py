"""Synthetic documents and pure Python reference implementations of the operators."""

import os
import random
import re
from itertools import combinations

import pyarrow.parquet as pq

from tests.helpers import create_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Café au lait 　 ΟΔΟΣ İ é 😀😀\x1f \x00 end  ",
    "It's 12345.\n\n\nthey'll  <|endoftext|>go<|startoftext|> <|ENDOFTEXT|>\r\n",
    "x" * 30_000,
]


def documents(spark, texts, partitions=3):
    """Create a documents DataFrame from texts or (doc_id, text[, source]) tuples."""
    rows = []
    for index, entry in enumerate(texts):
        doc_id, text, *source = entry if isinstance(entry, tuple) else (index, entry)
        rows.append((doc_id, text, "en", *(source or ["web"]), text and len(text) or 0))
    return create_df(spark, SCHEMA, rows).repartition(partitions)


def random_words(rng, count, vocab_size=5000):
    """Return ``count`` random words from a synthetic vocabulary."""
    return [f"w{rng.randrange(vocab_size)}x" for _ in range(count)]


def make_tokenizer_edge_cases():
    """Return tokenizer edge cases: whitespace variants, accents and a very long word."""
    rng = random.Random(7)
    characters = "aes't1. \n\t\r\x1c\x85  ​᠎　àΣ́中😀"
    texts = ["".join(rng.choices(characters, k=rng.randrange(60))) for _ in range(500)]
    return [*EDGE_CASE_TEXTS, *texts, "".join(rng.choices("thequickbrown", k=40_000))]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_ngrams(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def get_shingles(text):
    words = split_words((text or "").encode().lower().decode())
    return set(get_ngrams(words, min(5, len(words)))) if words else set()


def brute_force_components(texts, threshold_pct):
    """Label each text with the lowest index in its connected component, by all-pairs Jaccard."""
    shingles, labels = [get_shingles(text) for text in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            low, high = sorted([labels[i], labels[j]])
            labels = (
                [low if label == high else label for label in labels]
                if low < high
                else labels
            )
    return labels


def read_sample_rows(data_dir, table="documents"):
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()
