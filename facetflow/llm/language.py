"""Language identification with one Bloom filter whose cells hold a bit for each language.

Every 4-byte n-gram that is typical of a language is stored under that
language's bit. One look-up therefore returns all languages of an n-gram; a
text's n-grams are looked up together, each language's hits are counted, the
hits that a filter of this fill gives by chance are taken off, and the
language with most hits left is the answer.

The filter is small (a few MB whatever the corpus size) and is fitted on a
bounded sample: about `per_language` labelled documents of each language,
chosen by hash. The prediction sees nothing but the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetflow.llm.bytetext import LOWER, Texts, add_columns

#: Answer for a text without any letter.
UNDETERMINED = "und"
GRAM = 4
HASHES = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77))

#: Letters keep their lower-case byte; all other ASCII bytes become a space.
LETTERS = LOWER.copy()
LETTERS[:65] = LETTERS[91:97] = LETTERS[123:128] = 32


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams as 32-bit numbers, and the first and last position of each text's own."""
    data = np.concatenate([LETTERS[texts.data], np.full(GRAM, 32, np.uint8)]).astype(np.uint32)
    grams = data[: -GRAM + 1].copy()
    for k in range(1, GRAM):
        grams |= data[k : len(grams) + k] << np.uint32(8 * k)
    begin = texts.offsets[:-1]
    return grams, np.stack([begin, np.maximum(begin, texts.offsets[1:] - GRAM + 1)])


@dataclass
class LanguageFilter:
    """`cells[slot]` has bit l set if a typical n-gram of `languages[l]` falls on the slot."""

    languages: list[str]
    cells: list[np.ndarray]  # one array of 8-bit cells for every eight languages
    by_chance: np.ndarray  # for each language, how often a foreign n-gram hits

    @classmethod
    def fit(cls, samples: dict[str, list[str]], bits: int = 20, share: float = 0.5) -> LanguageFilter:
        """Learn from texts by language.

        An n-gram is typical of each language in which it is at least `share`
        times as frequent as in the language that uses it most.
        """
        languages = sorted(samples)
        found = []
        for name in languages:
            grams, spans = _grams(Texts.of(pa.array(samples[name], pa.string())))
            own = np.zeros(len(grams) + 1, np.int32)
            np.add.at(own, spans[0], 1)
            np.add.at(own, spans[1], -1)
            kept, counts = np.unique(grams[np.cumsum(own[:-1]) > 0], return_counts=True)
            found.append((kept, counts / max(1, counts.sum())))
        every = np.unique(np.concatenate([x for x, _ in found])) if found else np.zeros(0, np.uint32)
        most = np.zeros(len(every))
        for kept, rate in found:
            at = np.searchsorted(every, kept)
            most[at] = np.maximum(most[at], rate)
        cells = [np.zeros(1 << bits, np.uint8) for _ in range(0, len(languages), 8)]
        chance = np.zeros(len(languages))
        for k, (kept, rate) in enumerate(found):
            typical = kept[rate >= share * most[np.searchsorted(every, kept)]]
            plane, bit = cells[k // 8], np.uint8(1 << k % 8)
            for h in HASHES:
                plane[typical * h >> np.uint32(32 - bits)] |= bit
            chance[k] = np.mean(plane & bit > 0) ** len(HASHES)
        return cls(languages, cells, chance)

    def predict(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The index of the best language of each text, and its share of all hits (0 without hits)."""
        grams, (begin, end) = _grams(texts)
        hits = np.zeros((len(texts), len(self.languages)))
        shift = np.uint32(32 - int(np.log2(len(self.cells[0]))))
        slots = [grams * h >> shift for h in HASHES]
        for k in range(len(self.languages)):
            if k % 8 == 0:
                masks = np.bitwise_and.reduce([self.cells[k // 8][s] for s in slots])
            before = np.concatenate([[0], np.cumsum(masks >> np.uint8(k % 8) & np.uint8(1), dtype=np.int64)])
            chance = self.by_chance[k]
            hits[:, k] = np.maximum(0, before[end] - before[begin] - chance * (end - begin)) / max(1e-9, 1 - chance)
        total = hits.sum(axis=1)
        best = hits.argmax(axis=1)
        return best, np.where(total > 0, hits[np.arange(len(best)), best] / np.maximum(total, 1e-9), 0.0)


def sample_languages(docs: DataFrame, text: str, lang: str, key: Column, per_language: int) -> dict[str, list[str]]:
    """About `per_language` texts of each language, chosen by the hash of `key`.

    The expected number of texts is fixed, so what reaches the driver does not
    grow with the corpus.
    """
    labelled = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 40)) / float(1 << 40)
    chosen = F.lit(False)
    for name, n in sizes.items():
        chosen |= (F.col(lang) == name) & (draw < per_language / n)
    out: dict[str, list[str]] = {name: [] for name in sizes}
    for r in labelled.filter(chosen).select(lang, text).toLocalIterator():
        out[r[0]].append(r[1])
    return {name: texts for name, texts in out.items() if texts}


def identify(docs: DataFrame, model: LanguageFilter, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`docs` with `lang_pred` and `score` (0 to 1) in place of any columns so named.

    A null text, an empty one and one without any letter give `und` and 0, as
    does every text if the model was fitted on nothing. A text whose n-grams
    are all unknown gets the first language, with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batch: pa.RecordBatch) -> list[pa.Array]:
        model, texts = shared.value, Texts.of(batch.column(text))
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if model.languages:
            best, share = model.predict(texts)
            for i, x in enumerate(batch.column(text)):
                if (x := x.as_py()) and any(map(str.isalpha, x)):
                    names[i], scores[i] = model.languages[best[i]], share[i]
        return [pa.array(names, pa.string()), pa.array(scores)]

    return add_columns(docs, text, "lang_pred string, score double", label, keep)


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, by a filter fitted on three quarters of them.

    A document is held out of the fit if crc32 of its id, as text, leaves 2
    when divided by 4. The fit reads about 1,500 documents of each language.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = LanguageFilter.fit(sample_languages(docs.filter(~held), "text", "lang", F.col("doc_id"), 1500))
    return identify(docs.select("doc_id", "text", held.alias("held_out")), model, keep=["doc_id", "held_out"])
