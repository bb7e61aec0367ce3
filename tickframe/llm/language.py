"""Language identification by known words, backing off to character n-grams.

A word seen in training is scored by its log frequency in each language.  An
unseen word is scored by its longest known character n-grams: all those of the
greatest length of which at least one was seen.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.storage import stored

# Letters; the raised numbers and fractions of Latin text would count as such, too.
WORDS = re.compile(r"[^\W\d_²³¹¼½¾]+")
LONGEST_GRAM = 5
UNKNOWN = "und"
# Words that weren't seen in training whose scores one task remembers.
_REMEMBERED = 400_000


def _grams(word: str) -> Iterator[str]:
    marked = f"<{word}>"
    for size in range(1, LONGEST_GRAM + 1):
        for k in range(len(marked) - size + 1):
            yield marked[k:k + size]


class LanguageModel:
    """Log frequencies of words and n-grams in each language."""

    def __init__(self, words: dict[str, dict[str, int]], grams: dict[str, dict[str, int]]) -> None:
        """``words`` and ``grams``: counts by language and word or n-gram, for the same languages."""
        self.languages = sorted(words)
        self.words, self.word_scores = self._table(words)
        self.grams, self.gram_scores = self._table(grams)

    def _table(self, counts: dict[str, dict[str, int]]) -> tuple[dict[str, int], np.ndarray]:
        index = {key: k for k, key in enumerate(sorted(set().union(*counts.values())))}
        table = np.full((len(index), len(self.languages)), 0.5)
        for column, lang in enumerate(self.languages):
            for key, n in counts[lang].items():
                table[index[key], column] += n
        return index, np.log(table / table.sum(axis=0)).astype(np.float32) if index else table

    def unseen(self, word: str) -> np.ndarray:
        """Scores of a word that isn't in the vocabulary."""
        marked = f"<{word}>"
        for size in range(LONGEST_GRAM, 0, -1):
            known = [k for i in range(len(marked) - size + 1)
                     if (k := self.grams.get(marked[i:i + size])) is not None]
            if known:
                return self.gram_scores[known].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)


class _Scores(dict):
    """Row of each word in a table of scores that grows with unseen words."""

    def __init__(self, model: LanguageModel) -> None:
        super().__init__(model.words)
        self.model = model
        self.table = np.concatenate([model.word_scores, np.zeros_like(model.word_scores[:1])])
        self.used = len(model.words)

    def __missing__(self, word: str) -> int:
        if self.used == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[self.used] = self.model.unseen(word)
        self[word] = self.used
        self.used += 1
        return self.used - 1


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          max_texts: int = 5000, max_words: int = 150_000) -> LanguageModel:
    """Learn from about ``max_texts`` labelled texts of each language.

    Texts are picked by their hash.  N-grams are counted over all their words;
    about the ``max_words`` most common words of each language are also known
    as a whole.  Rows with a null text or label teach nothing; without any the
    model knows no language.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    share = F.least(F.lit(1 << 20), F.floor(F.lit(max_texts << 20) / F.count("*")) + 1)
    shares = rows.groupBy("lang").agg(share.alias("share"))
    picked = (rows.join(F.broadcast(shares), "lang")
              .where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share")).select("lang", "text"))

    def counted(batches: Iterator[pa.RecordBatch], parts) -> Iterator[pa.RecordBatch]:
        """Counts of what ``parts`` yields for each row of a batch, by language."""
        for batch in batches:
            counts: Counter = Counter()
            for lang, *row in zip(*(column.to_pylist() for column in batch.columns)):
                for key, n in parts(*row):
                    counts[lang, key] += n
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.string()),
                 pa.array(counts.values(), pa.int64())], ["lang", "key", "n"])

    def count(rows: DataFrame, parts) -> DataFrame:
        return (rows.mapInArrow(lambda batches: counted(batches, parts), "lang string, key string, n long")
                .groupBy("lang", "key").agg(F.sum("n").alias("n")))

    def by_language(counts: DataFrame) -> dict[str, dict[str, int]]:
        out: dict[str, dict[str, int]] = {}
        for batch in counts.toArrow().to_batches():
            for lang, key, n in zip(*(column.to_pylist() for column in batch.columns)):
                out.setdefault(lang, {})[key] = n
        return out

    words = stored(count(picked, lambda text: Counter(WORDS.findall(text.lower())).items()), "words")
    grams = by_language(count(words, lambda word, n: ((gram, n) for gram in _grams(word))))
    known = by_language(_most_common(words, max_words))
    return LanguageModel({lang: known.get(lang, {}) for lang in grams}, grams)


def _most_common(words: DataFrame, most: int) -> DataFrame:
    """About the ``most`` most common words of each language, equally common ones picked by their hash."""
    # How many words of a language share a count is few rows, however many words there are.
    sizes = words.groupBy("lang", "n").agg(F.count("*").alias("words"))
    more = F.coalesce(F.sum("words").over(
        Window.partitionBy("lang").orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shares = sizes.select("lang", "n", ((F.lit(most) - more) / F.col("words")).alias("share")).where("share > 0")
    return (words.join(F.broadcast(shares), ["lang", "n"])
            .where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < F.col("share") * (1 << 20)).select("lang", "key", "n"))


def identify(docs: DataFrame, model: LanguageModel, keep: list[Column | str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``score`` of every whole text.

    ``score`` is the probability of the language with a text's evidence counted
    as that of at most 20 words, so that it stays informative.  Texts that are
    null or hold no letter give ``und`` and 0, ties the first language by name.
    """
    rows = docs.select(*keep, F.col(text_col).alias("_text"))
    known = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))
    fields = [f for f in rows.schema.fields if f.name != "_text"]
    schema = rows.select(*[f.name for f in fields], F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = cloudpickle.loads(known.value)
        languages = model.languages
        scores = None
        for batch in batches:
            if scores is None or len(scores) > len(model.words) + _REMEMBERED:
                scores = _Scores(model) if languages else {}
            found, sure = [], []
            for text in batch.column(batch.num_columns - 1):
                words = WORDS.findall((text.as_py() or "").lower()) if languages else []
                if not any(c.isalpha() for word in words for c in word):
                    found.append(UNKNOWN)
                    sure.append(0.0)
                    continue
                at = [scores[w] for w in words]
                mean = scores.table[at].mean(axis=0, dtype=np.float64)
                best = int(mean.argmax())
                found.append(languages[best])
                sure.append(float(1 / np.exp((mean - mean[best]) * min(len(words), 20)).sum()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(found, pa.string()), pa.array(sure, pa.float64())], schema.names)

    return rows.mapInArrow(predict, schema)
