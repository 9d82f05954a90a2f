"""Small test corpora. All texts, including the low-quality and abusive samples, are synthetic."""

import itertools
import random

SYLLABLES = {
    "aa": ["ka", "ki", "to", "mo", "ra", "ne", "su", "ya"],
    "bb": ["sch", "ung", "ei", "pf", "ber", "ä", "keit", "zu"],
    "cc": ["да", "но", "ск", "ви", "ль", "ре", "ту", "ый"],
}
VOCABULARY = {
    lang: list(map("".join, itertools.product(parts, repeat=3)))
    for lang, parts in SYLLABLES.items()
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "?!",
    "1234",
    "x",
    "\x00",
    "😀 日本語",
    "a" * 300_000,
    "kakiki " * 100_000,
]


def words(seed, count, lang="aa"):
    """Sample random words with a Zipf-like frequency distribution."""
    vocabulary = VOCABULARY[lang]
    return random.Random(seed).choices(
        vocabulary, [1 / (rank + 3) for rank in range(len(vocabulary))], k=count
    )


def generate_text(seed, count=80, lang="aa"):
    return " ".join(words(seed, count, lang)).capitalize() + "."


def documents(spark, texts):
    """Build a DataFrame of the texts with sequential ids starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")
