"""Small test corpora. All words, languages and low-quality text are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": ["ta", "ri", "mon", "ka", "lu", "sen", "to", "ma"],
    "bb": ["sch", "ün", "ber", "eit", "zu", "ge", "ach", "ma"],
    "cc": ["eau", "ré", "oi", "qu", "ell", "çon", "ai", "to"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "word",
    "two  words\n",
    "\x00\x00 nul \x00",
    "no break em　wide\x85next\x1fsep     x",
    "😀 😀 😀 😀 𝒳 é İSTANBUL ß",
    "it's we'll 'tis I'M  don't.'s a., b,'d 12.5,3 <|endoftext|>",
    "line\nline\n\n\n \n \nline\r\nline\r\n#*$%&|<>",
]


def make_prose(seed: int, num_words: int = 80, language: str = "aa") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in words)


def make_low_quality_text(seed: int, num_words: int = 80) -> str:
    """Generate prose corrupted in one of three ways, selected by the seed."""
    text = make_prose(seed, num_words)
    return [
        text.upper().replace(" ", "!! "),
        text.replace(" ", "### "),
        text.replace(" ", " | "),
    ][seed % 3]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    rows = list(enumerate(texts) if ids is None else zip(ids, texts, strict=True))
    return spark.createDataFrame(rows, "doc_id long, text string")


def make_labelled_documents(
    spark: SparkSession, num_docs: int = 240
) -> tuple[DataFrame, DataFrame]:
    """Return documents and their quality labels. Every fourth document is low quality."""
    texts = [
        make_prose(n, 60 + n) if n % 4 else make_low_quality_text(n, 60 + n)
        for n in range(num_docs)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(num_docs)]
    return make_documents_df(spark, texts), spark.createDataFrame(
        labels, "doc_id long, quality int"
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, with the column name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in names))
