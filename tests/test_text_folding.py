"""Text folding in Spark agrees with Python's Unicode decomposition on generated names."""

from __future__ import annotations

import random
import unicodedata

from pyspark.sql import functions as F

from loadlens.functions.text import WHITE_SPACE, fold_text, normalize_shift

LETTERS = "abcdefghijklmnopqrstuvwxyzABCÁÉÍÓÚáéíóúÑñÜüÇçÀàÈèÂâÊêÔôÕõÃãŠšŽžŁłØøÅåÆæœŒßĞğİıŞş"
SPACES = " \t  　"


def python_fold(text: str) -> str:
    stripped = text.strip(WHITE_SPACE).upper()
    decomposed = unicodedata.normalize("NFD", stripped)
    return "".join(c for c in decomposed if not unicodedata.combining(c))


def test_fold_matches_unicode_decomposition(spark):
    rng = random.Random(11)
    names = []
    for _ in range(400):
        word = "".join(rng.choice(LETTERS) for _ in range(rng.randint(1, 8)))
        names.append(rng.choice(["", " ", SPACES]) + word + rng.choice(["", "  ", SPACES]))
    df = spark.createDataFrame([(n,) for n in names], "v string")
    got = [r[0] for r in df.select(fold_text(F.col("v"))).collect()]
    assert got == [python_fold(n) for n in names]


def test_shift_codes_of_generated_spellings(spark):
    rng = random.Random(5)
    spellings = ["m", "am", "mañana", "manana", "t", "pm", "tarde", "noche", "gym", "doble"]
    raw = []
    for _ in range(200):
        word = "".join(ch.upper() if rng.random() < 0.5 else ch for ch in rng.choice(spellings))
        raw.append(rng.choice(["", "\t", " "]) + word + rng.choice(["", " ", " "]))
    df = spark.createDataFrame([(s,) for s in raw], "v string")
    got = [r[0] for r in df.select(normalize_shift(F.col("v"))).collect()]
    expected = []
    for s in raw:
        folded = python_fold(s)
        expected.append("M" if folded in ("M", "MANANA", "AM") else "T" if folded in ("T", "TARDE", "PM") else folded)
    assert got == expected
