"""Language identification by rank-order n-gram profiles.

A language's profile is its most frequent letter n-grams in order of frequency.
A document gets the language whose order differs least from its own: the
out-of-place distance sums, over the document's n-grams, how far each one's
rank is from its rank in the profile, with a fixed charge for n-grams that the
profile lacks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
MAX_NGRAM = 4
PROFILE_SIZE = 400
DOCUMENTS_PER_LANGUAGE = 1500
_BOUNDARY = " "
_BLOCK_CHARS = 1 << 20
_BLOCK_CELLS = 1 << 21


def _letters_only(text: str) -> str:
    """Lower-case words of letters, with one space around each."""
    return _BOUNDARY + _BOUNDARY.join("".join(c if c.isalpha() else _BOUNDARY for c in text.lower()).split()) + _BOUNDARY


def learn_profiles(
    labelled: DataFrame,
    max_ngram: int = MAX_NGRAM,
    profile_size: int = PROFILE_SIZE,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
) -> dict[str, list[str]]:
    """Most frequent n-grams of each language in ``labelled`` (doc_id, text, lang), most frequent first.

    About ``documents_per_language`` documents of a language are read, chosen
    by a hash of doc_id and text (all of them if there are fewer), so the cost of
    learning is bounded. Rows without a language or text are ignored; no rows
    give no profiles.
    """
    rows = labelled.select("doc_id", "lang", "text").filter("lang is not null and text is not null")
    # One row a language, as few as the profiles that come back to the driver.
    rates = rows.groupBy("lang").agg((F.lit(documents_per_language) / F.count("*")).alias("rate"))
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / F.lit(float(1 << 53))
    chosen = rows.withColumn("drawn", drawn).join(F.broadcast(rates), "lang").filter("drawn < rate").select("lang", "text")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                text, own = _letters_only(text), counts.setdefault(lang, Counter())
                for n in range(1, max_ngram + 1):
                    own.update(map("".join, zip(*(text[i:] for i in range(n)))))
        for lang, own in counts.items():
            own = [(g, c) for g, c in own.items() if g != _BOUNDARY and _BOUNDARY not in g[1:-1]]
            yield pd.DataFrame({"lang": lang, "ngram": [g for g, _ in own], "n": [c for _, c in own]})

    ngrams = (
        chosen.mapInPandas(counted, "lang string, ngram string, n bigint")
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
    )
    rank = F.expr("row_number() over (partition by lang order by n desc, ngram)")
    top = ngrams.withColumn("place", rank).filter(F.col("place") <= profile_size)
    profiles: dict[str, list[str]] = {}
    for row in top.orderBy("lang", "place").collect():  # profile_size rows a language
        profiles.setdefault(row.lang, []).append(row.ngram)
    return profiles


class ProfileMatcher:
    """Scores whole texts against profiles, many texts at a time.

    N-grams are found by walking a table of the profiles' n-grams letter by
    letter for all positions of a block of texts at once. Distances are added up
    over the n-grams that a text holds, however many the profiles have. N-grams in no
    profile say nothing about which language is nearer and are left out of the
    document's ranking.
    """

    def __init__(self, profiles: dict[str, list[str]]) -> None:
        self.langs = sorted(profiles)
        best: dict[str, int] = {}
        for ngrams in profiles.values():
            for rank, g in enumerate(ngrams):
                best[g] = min(best.get(g, rank), rank)
        self.ngrams = sorted(best, key=lambda g: (best[g], g))  # common ones first, which settles ties
        chars = sorted(set("".join(self.ngrams)) | {_BOUNDARY})
        self.char = np.zeros(0x110000, np.int32)
        self.char[[ord(c) for c in chars]] = np.arange(1, len(chars) + 1)
        # Whatever is no letter is a boundary; letters in no profile are 0.
        self.width = len(chars) + 1
        nodes = {"": 0}
        for g in self.ngrams:
            for n in range(1, len(g) + 1):
                nodes.setdefault(g[:n], len(nodes))
        # Node 0 is "no n-gram"; the walk starts at the row of the empty prefix, kept last.
        self.root = len(nodes)
        self.next = np.zeros((len(nodes) + 1) * self.width, np.int32)
        for g, node in nodes.items():
            if g:
                row = nodes[g[:-1]] if len(g) > 1 else self.root
                self.next[row * self.width + self.char[ord(g[-1])]] = node
        self.column = np.full(len(nodes), -1, np.int32)
        self.column[[nodes[g] for g in self.ngrams]] = np.arange(len(self.ngrams))
        self.depth = max(map(len, self.ngrams), default=0)
        self.ranks = np.full((len(self.langs), len(self.ngrams)), -1, np.int32)
        for i, lang in enumerate(self.langs):
            places = {g: r for r, g in enumerate(profiles[lang])}
            self.ranks[i] = [places.get(g, -1) for g in self.ngrams]
        self.missing = max(map(len, profiles.values()), default=0)

    def _known_ngrams(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The profiles' n-grams that occur in ``texts``: number of the text, number of the n-gram, occurrences."""
        joined = _BOUNDARY + _BOUNDARY.join(texts) + _BOUNDARY
        lengths = np.array([len(t) + 1 for t in texts])
        owner = np.repeat(np.arange(len(texts), dtype=np.int64), lengths)
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = self.char[points]
        if (unknown := codes == 0).any():
            different = np.unique(points[unknown])
            others = different[[not chr(p).isalpha() for p in different]]
            codes[unknown & np.isin(points, others)] = self.char[ord(_BOUNDARY)]
        counts = np.zeros(len(texts) * len(self.ngrams), np.int64)
        node = self.next[self.root * self.width + codes[:-1]]
        for n in range(1, self.depth + 1):
            column = self.column[node]
            hit = np.flatnonzero((column >= 0) & (node > 0))
            counts += np.bincount(owner[hit] * len(self.ngrams) + column[hit], minlength=len(counts))
            node = self.next[node[:-1] * self.width + codes[n : len(node) - 1 + n]]
        cells = np.flatnonzero(counts)
        return cells // len(self.ngrams), cells % len(self.ngrams), counts[cells]

    def _match(self, texts: list[str]) -> Iterator[tuple[str, float]]:
        owner, ngram, count = self._known_ngrams(texts)
        order = np.lexsort((ngram, -count, owner))
        owner, ngram = owner[order], ngram[order]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        ranked = place < self.missing
        owner, ngram, place = owner[ranked], ngram[ranked], place[ranked]
        distance = np.empty((len(self.langs), len(texts)))
        for k, ranks in enumerate(self.ranks):
            rank = ranks[ngram]
            distance[k] = np.bincount(owner, np.where(rank < 0, self.missing, np.abs(place - rank)), minlength=len(texts))
        known = np.bincount(owner, minlength=len(texts))
        nearest = distance.argmin(0)
        for i, k in enumerate(nearest):
            yield self.langs[k], float(np.clip(1 - distance[k, i] / (known[i] * self.missing), 0, 1)) if known[i] else 0.0

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """(language, score) of each text; ``und`` and 0 where it has no letter or nothing was learnt."""
        out: list[tuple[str, float]] = [(UNDETERMINED, 0.0)] * len(texts)
        block: list[int] = []
        size = 0
        most = max(1, min(1000, _BLOCK_CELLS // max(len(self.ngrams), 1)))  # bounds the table of counts
        for i, text in enumerate(texts):
            if self.langs and text and any(map(str.isalpha, text)):
                block.append(i)
                size += len(text)
            if block and (size >= _BLOCK_CHARS or i == len(texts) - 1 or len(block) == most):
                for k, found in zip(block, self._match([texts[k].lower() for k in block])):
                    out[k] = found
                block, size = [], 0
        return out


def identify_languages(documents: DataFrame, profiles: dict[str, list[str]]) -> DataFrame:
    """``documents`` with columns lang_pred and score (0 to 1, 1 for a perfect match of ranks).

    Only ``text`` is looked at, as a whole. A text that is NULL or has no
    letter is ``und`` with score 0; letters that no profile knows leave the
    score at 0. Existing columns of those two names are replaced; rows and all
    other columns stay as they are.
    """

    @F.pandas_udf("lang_pred string, score double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        matcher = ProfileMatcher(profiles)
        for texts in batches:
            yield pd.DataFrame(matcher.predict(list(texts)), columns=["lang_pred", "score"])

    kept = documents.drop("lang_pred", "score")
    found = kept.select(F.struct("*").alias("row"), scored("text").alias("found"))
    return found.select("row.*", "found.*")


def with_held_out(documents: DataFrame) -> DataFrame:
    """Adds held_out: a fixed third of the documents, by checksum of doc_id, that nothing is learnt from."""
    third = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return documents.withColumn("held_out", F.coalesce(third, F.lit(False)))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the labelled ones that are not held out."""
    documents = with_held_out(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    profiles = learn_profiles(documents.filter("not held_out"))
    found = identify_languages(documents.select("doc_id", "held_out", "text"), profiles)
    return found.select("doc_id", "held_out", "lang_pred", "score")
