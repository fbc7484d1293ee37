"""Small made-up corpora for the tests of the text operators."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, lang="en", source="a"):
    """One document for each text, numbered from 0."""
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in enumerate(texts)], DOCS)


def prose(seed, words, syllables=("ka", "lo", "mi", "ren", "tu", "sab", "ol", "in")):
    """Invented words; equal seeds give equal texts."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))
