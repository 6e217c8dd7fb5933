"""Document fingerprints whose agreement estimates the overlap of weighted words.

Consistent weighted sampling draws one word per sample from a document, in
proportion to how often it occurs, with draws that depend on the word and its
count alone. The chance that two documents draw the same is their generalised
Jaccard similarity: the sum of each word's smaller count over that of its
larger count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestar.llm.url_filter import ascii_lower

SAMPLES = 32
_WHITE_SPACE = r"[\x20\x09-\x0D]+"
_NO_WORDS = -1
_LOW_32 = 0xFFFFFFFF


def _uniforms(bits: Column) -> list[Column]:
    """Three numbers between 0 and 1, neither included, from 63 bits of a hash."""
    parts = [F.shiftrightunsigned(bits, 21 * i).bitwiseAND(F.lit((1 << 21) - 1)) for i in range(3)]
    return [(p + 0.5) * (1 / (1 << 21)) for p in parts]


def _draw(sample: int) -> Column:
    """A word's bid in a sample, as a number whose low half names the word and its level.

    With r and c from the Gamma(2, 1) distribution and b uniform, a word of
    count n has the level t = floor(ln n / r + b) and bids
    ln c - r (t - b + 1). The lowest bid wins.
    """
    u1, u2, b = _uniforms(F.xxhash64("term", F.lit(2 * sample)))
    u3, u4, _ = _uniforms(F.xxhash64("term", F.lit(2 * sample + 1)))
    r, c = -F.ln(u1 * u2), -F.ln(u3 * u4)
    level = F.floor(F.col("log_count") / r + b)
    bid = F.ln(c) - r * (level - b + 1)
    rank = ((bid + 128) * (1 << 23)).cast("bigint")  # bids lie well within -128 and 128
    name = F.col("term").bitwiseXOR(level).bitwiseAND(F.lit(_LOW_32))
    return F.call_function("shiftleft", rank, F.lit(32)).bitwiseOR(name)


def signatures(texts: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """``keys`` and ``signature``, an array of ``samples`` draws, for each row of ``texts``.

    ``texts`` has a column ``text``, and ``keys`` tell its rows apart. Words end
    at ASCII white space, and A-Z count as lower case. Equal texts have equal
    signatures. Texts without words, NULL among them, have all draws -1, so
    they agree with each other and with nothing else. If ``texts`` is
    partitioned by some of ``keys``, no further shuffle is needed.
    """
    words = texts.select(*keys, F.explode(F.split(F.coalesce(ascii_lower(F.col("text")), F.lit("")), _WHITE_SPACE)).alias("word"))
    # The empty word keeps rows without others; it takes no part in the draws.
    terms = words.groupBy(*keys, F.when(F.col("word") != "", F.xxhash64("word")).alias("term")).agg(F.count("*").alias("n"))
    terms = terms.select(*keys, "term", F.ln("n").alias("log_count"))
    draws = terms.groupBy(*keys).agg(*[F.min(_draw(i)).alias(f"s{i}") for i in range(samples)])
    named = [F.coalesce(F.col(f"s{i}").bitwiseAND(F.lit(_LOW_32)), F.lit(_NO_WORDS)) for i in range(samples)]
    return draws.select(*keys, F.array(*named).alias("signature"))


def fingerprint(signature: Column, samples: int = SAMPLES) -> Column:
    """The signature as text: the last four hexadecimal digits of each draw."""
    digits = [F.lpad(F.hex(signature[i].bitwiseAND(F.lit(0xFFFF))), 4, "0") for i in range(samples)]
    return F.lower(F.concat(*digits))


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """The share of samples in which two signatures agree (0 to 1), which estimates their similarity."""
    return reduce(Column.__add__, [(a[i] == b[i]).cast("int") for i in range(samples)]) / F.lit(float(samples))
