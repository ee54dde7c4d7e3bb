"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is the product of
their vectors, each rotated by its place in the run, so that "the" and "het" are nearly
orthogonal. The sum over all runs of a text is its profile; the sum over all texts of a
language is the language's prototype. A text gets the language whose prototype has the
highest cosine with its profile.

Prototypes are small (one vector per language) and are summed over all labelled texts in
one pass, partition by partition.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.llm.workers import once
from dimhistory.sources.tables import read_table

UNDETERMINED = "und"
DIMENSIONS = 512
#: Characters counted at a time, so that very long texts take bounded memory.
PART = 1 << 20
_SPACE = 0


class Model(NamedTuple):
    """Languages and their prototypes, one row each, scaled to length 1."""

    languages: list[str]
    prototypes: np.ndarray


class Letters:
    """Letters met by this process and their random vectors, which are the same in every process."""

    def __init__(self):
        letters = [c for c in range(0x110000) if chr(c).isalpha()]
        self._place = np.full(0x110000, _SPACE, np.int32)
        self._place[letters] = -1
        self._vectors = [self._draw(_SPACE)]
        self._rotated = self._stacked()

    @staticmethod
    def _draw(code: int) -> np.ndarray:
        return np.random.default_rng(code).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1

    def _stacked(self) -> list[np.ndarray]:
        vectors = np.stack(self._vectors)
        return [np.roll(vectors, by, 1) for by in range(3)]

    def places(self, text: str) -> np.ndarray:
        """Each letter's place in the table of vectors; any run of other characters is one space."""
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
        places = self._place[codes]
        if places.min(initial=0) < 0:
            for code in np.unique(codes[places < 0]).tolist():
                self._place[code] = len(self._vectors)
                self._vectors.append(self._draw(code))
            self._rotated = self._stacked()
            places = self._place[codes]
        keep = places != _SPACE
        keep[1:] |= places[:-1] != _SPACE
        keep[:1] = True
        return places[keep]

    def profile(self, text: str) -> tuple[np.ndarray, int]:
        """The summed vectors of all three-letter runs, and how many runs there are."""
        total, seen, text = np.zeros(DIMENSIONS), 0, f" {text} "
        for at in range(0, len(text) - 2, PART):
            places = self.places(text[at : at + PART + 2])
            size = len(self._vectors)
            kind = np.int32 if size < 1290 else np.int64
            runs = (places[:-2].astype(kind) * size + places[1:-1]) * size + places[2:]
            runs, counts = np.unique(runs, return_counts=True)
            seen += int(counts.sum())
            for part in range(0, len(runs), 4096):
                r, n = runs[part : part + 4096], counts[part : part + 4096].astype(np.float32)
                first, second, third = self._rotated
                total += n @ (first[r // size**2] * second[r // size % size] * third[r % size]).astype(np.float32)
        return total, seen


def _letters() -> Letters:
    return once("letters", Letters)


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """Sum the prototypes of all languages in ``lang``; rows with a NULL text or language teach nothing.

    The driver receives one vector per language. With no labelled text the model knows none.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(DIMENSIONS))
        for batch in batches:
            texts = defaultdict(list)
            for value, name in zip(batch.column(0), batch.column(1).to_pylist()):
                texts[name].append(value.as_py())
            for name, own in texts.items():
                totals[name] += _letters().profile(" ".join(own))[0]
        for name, total in totals.items():
            yield pa.RecordBatch.from_pydict({"lang": [name] * DIMENSIONS, "at": np.arange(DIMENSIONS, dtype=np.int32),
                                              "total": total})

    rows = (
        labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
        .mapInArrow(sums, "lang string, at int, total double")
        .groupBy("lang", "at").agg(F.sum("total").alias("total"))
        .collect()
    )
    languages = sorted({r.lang for r in rows})
    prototypes = np.zeros((len(languages), DIMENSIONS))
    for r in rows:
        prototypes[languages.index(r.lang), r.at] = r.total
    return Model(languages, prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9))


def identify(docs: DataFrame, model: Model, text: str = "text", into: str = "language") -> DataFrame:
    """Add the language of a whole text as a struct of ``lang``, ``score`` (0 to 1) and ``runs``.

    A text that is NULL or has no letter is ``und`` with score 0. Ties go to the language
    that comes first by name. Every row is kept, repeated rows and other columns included;
    a column already named ``into`` is replaced.
    """

    @F.arrow_udf("struct<lang: string, score: double, runs: long>")
    def predict(column: pa.Array) -> pa.Array:
        names, scores, runs = [], [], []
        for value in column:
            total, seen = _letters().profile(value.as_py() or "")
            length = np.linalg.norm(total)
            known = seen > 0 and length > 0 and model.languages
            cosines = model.prototypes @ total / length if known else np.zeros(1)
            names.append(model.languages[cosines.argmax()] if known else UNDETERMINED)
            scores.append(float(np.clip(cosines.max(), 0, 1)))
            runs.append(seen)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                           pa.array(runs, pa.int64())], ["lang", "score", "runs"])

    return docs.withColumn(into, predict(F.col(text)))


def is_readable(language: Column, least_score: float = 0.1, least_runs: int = 50) -> Column:
    """Whether a text has letters and, if it is long enough to tell, resembles any known language."""
    foreign = (language["lang"] != UNDETERMINED) & (language["runs"] >= least_runs) & (language["score"] < least_score)
    return (language["runs"] > 0) & ~foreign


def in_fold(key: str, fold: int, folds: int = 5) -> Column:
    """Whether a row falls into one of ``folds`` by the checksum of its key; a NULL key falls into none."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit(docs.where(~in_fold("doc_id", 0)))
    return identify(docs, model).select(
        "doc_id", in_fold("doc_id", 0).alias("held_out"),
        F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))
