"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram's vector binds its
letters' vectors, each permuted by its place, and a text's profile is the bundle
(sum) of its n-grams' vectors. Texts of known language bundle into prototypes; a
text belongs to the prototype with the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 1024
GRAM = 3
#: Symbols for letters: 0 stands for everything between words, 1 to 26 for a to z, the others are shared by hash.
SYMBOLS = 128
#: N-grams that a learning task holds before it adds them up.
HELD_GRAMS = 1_000_000
#: How strongly differences between cosines count in the score.
SHARPNESS = 25.0
UNKNOWN = "und"


@lru_cache(maxsize=1)
def symbol_table() -> np.ndarray:
    """Symbol of every code point."""
    table = np.zeros(0x110000, np.uint8)
    others = np.array([c for c in range(128, 0x110000) if chr(c).isalpha()])
    table[others] = 27 + others % (SYMBOLS - 27)
    table[ord("a"):ord("z") + 1] = np.arange(1, 27)
    return table


@lru_cache(maxsize=1)
def letter_vectors() -> np.ndarray:
    """Vectors of all symbols at each place of an n-gram; a place permutes them by rotation."""
    letters = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (SYMBOLS, SIZE))
    return np.stack([np.roll(letters, place, axis=1) for place in range(GRAM)])


def grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter n-grams of a text, as numbers, and how often each occurs; none if it has no letter."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le"), "<u4")
    symbols = np.concatenate([[0], symbol_table()[points], [0]]).astype(np.int64)
    symbols = symbols[np.concatenate([[True], (symbols[1:] > 0) | (symbols[:-1] > 0)])]
    codes = np.zeros(max(0, len(symbols) - GRAM + 1), np.int64)
    for place in range(GRAM):
        codes = codes * SYMBOLS + symbols[place:place + len(codes)]
    return np.unique(codes, return_counts=True)


def bundle(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of the n-grams' bound vectors."""
    total = np.zeros(SIZE, np.float64)
    vectors = letter_vectors()
    for start in range(0, len(codes), 4096):
        part, bound = codes[start:start + 4096], None
        for place in range(GRAM):
            letter = vectors[place][part // SYMBOLS ** (GRAM - 1 - place) % SYMBOLS]
            bound = letter if bound is None else bound * letter
        total += counts[start:start + 4096].astype(np.float32) @ bound.astype(np.float32)
    return total


def add_up(together: dict[str, list], profiles: dict[str, np.ndarray]) -> None:
    """Bundle the held n-grams of each language into its profile, equal ones at once, and let go of them."""
    for lang, found in together.items():
        codes, of = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
        summed = np.bincount(of, np.concatenate([w for _, w in found]), len(codes))
        profiles[lang] = profiles.get(lang, 0) + bundle(codes, summed)
    together.clear()


def fit(known: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Unit prototype of every language in ``known``, from all its texts.

    Rows with a null language, and texts without letters, teach nothing. The
    number of languages is taken to be small: a vector of each reaches the driver.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles: dict[str, np.ndarray] = {}
        together: dict[str, list] = {}
        held = 0
        for batch in batches:
            for lang, text in zip(*batch.columns, strict=True):
                codes, counts = grams(text.as_py())
                together.setdefault(lang.as_py(), []).append((codes, counts / max(1, counts.sum())))
                held += len(codes)
                if held > HELD_GRAMS:
                    add_up(together, profiles)
                    held = 0
        add_up(together, profiles)
        for lang, profile in profiles.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * SIZE), pa.array(range(SIZE), pa.int32()),
                                              pa.array(profile)], ["lang", "place", "value"])

    learnt = (known.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter("lang is not null")
              .mapInArrow(learn, "lang string, place int, value double"))
    prototypes: dict[str, np.ndarray] = {}
    for r in learnt.groupBy("lang", "place").agg(F.sum("value").alias("value")).collect():
        prototypes.setdefault(r["lang"], np.zeros(SIZE))[r["place"]] = r["value"]
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(prototypes.items()) if v.any()}


def language(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """Struct of ``lang``, ``score`` (0 to 1, the chance among the known languages) and ``cosine``.

    A null text or one without letters is ``und`` with score 0. Without
    prototypes every text is. Ties go to the language that sorts first.
    """
    names, known = list(prototypes), np.array(list(prototypes.values())).reshape(-1, SIZE)

    @F.pandas_udf("lang string, score double, cosine double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            codes, counts = grams(text)
            if not len(codes) or not names:
                rows.append((UNKNOWN, 0.0, 0.0))
                continue
            profile = bundle(codes, counts)
            cosines = known @ profile / max(np.linalg.norm(profile), 1e-9)
            best = int(cosines.argmax())
            rows.append((names[best], 1 / np.exp(SHARPNESS * (cosines - cosines[best])).sum(), cosines[best]))
        return pd.DataFrame(rows, columns=["lang", "score", "cosine"])

    return identify.asNondeterministic()(text)
