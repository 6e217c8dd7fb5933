"""Allow and block rules for URLs, behind a blocked Bloom filter.

A rule names a host and the beginning of a path. Every URL could match one key
for each of its parent domains, as far as rules' hosts have so many labels, and
each length that a rule's path has. A Bloom
filter whose keys set a few bits of one 64-bit word drops nearly all of these
keys where the URL is read; an exact join on the rest removes false hits.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter has a word for every four rules, within these bounds, so that few false hits get through.
FILTER_WORDS = (1 << 10, 1 << 20)
_BITS_PER_KEY = 6
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _word(key: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(words)).cast("int")


def _mask(key: Column) -> Column:
    """Up to ``_BITS_PER_KEY`` bits of a 64-bit word, from a second hash of the key."""
    bits = F.xxhash64(key, F.lit("bits"))
    places = [F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(_BITS_PER_KEY)]
    return reduce(Column.bitwiseOR, [F.call_function("shiftleft", F.lit(1).cast("bigint"), p) for p in places])


def bloom_filter(keys: DataFrame, words: int) -> DataFrame:
    """One row with ``filter``, an array of ``words`` 64-bit words, over the column ``key``.

    Its size does not depend on the number of keys; more keys only let more
    false hits through.
    """
    used = keys.groupBy(_word(F.col("key"), words).alias("word")).agg(F.bit_or(_mask(F.col("key"))).alias("bits"))
    every = keys.sparkSession.range(words).select(F.col("id").cast("int").alias("word"))
    full = every.join(used, "word", "left").select(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")).alias("w"))
    return full.agg(F.sort_array(F.collect_list("w")).getField("bits").alias("filter"))


def judge_urls(pages: DataFrame, rules: DataFrame, filter_words: int | None = None) -> DataFrame:
    """``pages`` with host, path, rule and verdict for its column ``url``.

    ``rules`` has host, path and action (``allow`` or ``block``). A rule fits
    its host and all subdomains if the URL's path starts with the rule's path;
    the longest rule wins, with equal length the longer host, and ``block`` of
    two equal rules. ``rule`` is its host and path, NULL where none fits; such
    URLs are allowed. The host is what follows the first ``://``, A-Z in lower
    case, the path what follows up to ``?`` or ``#``; both are empty for NULL
    and for text without ``://``. The Bloom filter has ``filter_words`` words of
    64 bits, by default as many as suit the number of rules; its size has no
    influence on the result. Rules with a NULL are ignored. Existing
    columns of the four names are replaced; rows and other columns stay.
    """
    known = (
        rules.dropna(subset=["host", "path", "action"])
        .select(ascii_lower(F.col("host")).alias("host"), "path", "action")
        .withColumn("key", F.concat("host", "path"))
    )
    # "block" sorts after "allow".
    known = known.groupBy("key").agg(F.max(F.struct(F.length("host").alias("host_length"), "action")).alias("best"))
    if filter_words is None:
        filter_words = min(max(known.count() // 4, FILTER_WORDS[0]), FILTER_WORDS[1])
    labels = rules.agg(F.coalesce(F.max(F.size(F.split("host", "[.]"))), F.lit(1))).scalar()
    lengths = rules.agg(F.sort_array(F.collect_set(F.length("path"))).alias("lengths"))
    url = F.coalesce("url", F.lit(""))
    parsed = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": ascii_lower(F.regexp_extract(url, _URL, 1)), "path": F.regexp_extract(url, _URL, 2)}
    )
    depths = F.sequence(F.lit(1), F.least(F.size(F.split("host", "[.]")), labels))
    keys = (
        parsed.select("host", "path", F.explode(depths).alias("depth"))
        .select("host", "path", F.expr("substring_index(host, '.', -depth)").alias("domain"))
        .select("host", "path", "domain", F.explode(lengths.scalar()).alias("n"))
        .filter(F.col("n") <= F.length("path"))
        .select("host", "path", F.concat("domain", F.expr("substring(path, 1, n)")).alias("key"))
    )
    word = F.get(bloom_filter(known, filter_words).scalar(), _word(F.col("key"), filter_words))
    possible = keys.filter(word.bitwiseAND(_mask(F.col("key"))) == _mask(F.col("key")))
    longest = F.max(F.struct(F.length("key").alias("n"), "best.host_length", "key", "best.action")).alias("won")
    found = possible.join(known, "key").groupBy("host", "path").agg(longest)
    judged = parsed.join(found, ["host", "path"], "left")
    return judged.select(
        *parsed.columns, F.col("won.key").alias("rule"), F.coalesce("won.action", F.lit("allow")).alias("verdict")
    )
