"""Quality rules: text statistics, and lines that too many documents of a host share.

Navigation bars, licence notes and banners recur in otherwise different
documents of one host.  The operator normalises every line, counts the
different documents of the host that hold it, removes lines above the limits,
and rejects a document of which too little is left.  Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genefold.llm.common import SPACES, content_key, let, read_landed, stored, words_of

#: A line is boilerplate when at least this many different documents of the host hold it.
MIN_DOCUMENTS = 30
#: Copies of one document share most of their lines.  A line is boilerplate only if the
#: different documents make up at least this share of the different texts that hold it.
MIN_VARIETY = 0.5
#: Texts with a smaller share of letters outside frequent lines are copies and do not count.
MIN_OWN = 0.05
#: A document is depleted when less than this share of its letters is left.
MIN_LEFT = 0.3


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window which the text holds twice or more."""

    def covered(hashes: Column) -> Column:
        def from_sorted(pairs: Column) -> Column:
            twice = F.filter(pairs, lambda e, k: (e["h"] == F.get(pairs, k - 1)["h"]) | (e["h"] == F.get(pairs, k + 1)["h"]))
            starts = F.sort_array(F.transform(twice, lambda e: e["p"]))
            return F.aggregate(
                starts,
                F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
                lambda acc, p: F.struct((acc["n"] + F.least(F.lit(3), p - acc["last"])).alias("n"), p.alias("last")),
                lambda acc: acc["n"],
            )

        pairs = F.sort_array(F.transform(hashes, lambda h, p: F.struct(h.alias("h"), p.alias("p"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(pairs, from_sorted)
        )

    windows = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(
        let(F.slice(windows, F.lit(1), F.size(words) - 2), covered)
    )


def _repeated_lines(text: Column) -> Column:
    filled = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return let(filled, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def text_statistics(text: Column) -> Column:
    """A struct of the statistics of one text; null text counts as empty.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal
    an earlier line) and ``n_repeat_words`` (words in three-word windows found
    twice or more, the first included).
    """
    whole = F.coalesce(text, F.lit(""))
    return let(
        words_of(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _repeated_lines(whole).cast("long").alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"),
        ),
    )


def _normal_lines(text: Column) -> Column:
    """Each line in lower case with runs of anything but letters as one space."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\n]+", " ")
    return F.transform(F.split(plain, "\n"), lambda line: F.btrim(line))


def _line_key(line: Column) -> Column:
    return F.xxhash64(line)


def _line_rows(docs: DataFrame, text: str, host: str) -> DataFrame:
    """``host``, ``key`` of the text, ``line`` (hash), ``letters`` and the extreme hashes of its word pairs, for each line with letters."""

    def described(line: Column, key: Column) -> Column:
        pairs = let(F.split(line, " "), lambda words: F.transform(
            words, lambda w, i: F.xxhash64(w, F.get(words, (i + 1) % F.size(words)))))
        return let(pairs, lambda hashes: F.struct(
            key.alias("key"), _line_key(line).alias("line"), F.length(line).cast("long").alias("letters"),
            F.array_min(hashes).alias("smallest"), F.array_max(hashes).alias("largest")))

    filled = F.filter(_normal_lines(F.col(text)), lambda x: x != "")
    return docs.select(
        F.coalesce(F.col(host), F.lit("")).alias("host"),
        F.inline(let(content_key(F.col(text)), lambda key: F.transform(filled, lambda x: described(x, key)))),
    )


def frequent_lines(docs: DataFrame, text: str = "text", host: str = "source", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``host`` and ``line`` (hash) of the lines that at least ``min_documents`` different texts of a host hold."""
    hashes = F.transform(F.filter(_normal_lines(F.col(text)), lambda x: x != ""), _line_key)
    lines = docs.select(F.coalesce(F.col(host), F.lit("")).alias("host"), F.xxhash64(F.col(text)).alias("text"),
                        F.explode(F.array_distinct(hashes)).alias("line"))
    return lines.distinct().groupBy("host", "line").count().filter(F.col("count") >= min_documents).select("host", "line")


def shared_lines(docs: DataFrame, text: str = "text", host: str = "source",
                 min_documents: int = MIN_DOCUMENTS, min_variety: float = MIN_VARIETY) -> DataFrame:
    """For each different text that holds boilerplate: ``host``, ``key``, ``lines`` (hashes), ``left`` (share of letters).

    Documents are told apart by what they hold besides frequent lines, so pages
    of one template differ however much of them it fills, while copies with
    changed words still have most word pairs of the rest in common.  Lines
    without letters are never boilerplate.
    """
    frequent = stored(frequent_lines(docs, text, host, min_documents), "frequent-lines")
    own = F.col("frequent").isNull()
    # Equal texts repeat all their rows alike, so the shares of letters hold for any number of them.
    texts = stored(
        _line_rows(docs, text, host).join(frequent.withColumn("frequent", F.lit(True)), ["host", "line"], "left")
        .groupBy("host", "key", "line", "frequent")
        .agg(F.sum("letters").alias("letters"), F.min("smallest").alias("smallest"), F.max("largest").alias("largest"))
        .groupBy("host", "key")
        .agg(F.collect_list(F.when(~own, F.struct("line", "letters"))).alias("lines"), F.sum("letters").alias("all_letters"),
             F.sum(F.when(own, F.col("letters")).otherwise(0)).alias("own_letters"),
             F.min(F.when(own, F.col("smallest"))).alias("smallest"), F.max(F.when(own, F.col("largest"))).alias("largest"))
        .filter(F.size("lines") > 0), "texts-with-frequent-lines")
    common = (
        texts.filter(F.col("own_letters") >= MIN_OWN * F.col("all_letters"))
        .select("host", "smallest", "largest", F.explode("lines.line").alias("line"))
        .groupBy("host", "line")
        .agg(F.greatest(F.countDistinct("smallest"), F.countDistinct("largest")).alias("documents"), F.count("*").alias("texts"))
        .filter((F.col("documents") >= min_documents) & (F.col("documents") >= min_variety * F.col("texts")))
        .select("host", "line")
    )
    return (
        texts.select("host", "key", "all_letters", F.inline("lines")).join(common, ["host", "line"])
        .groupBy("host", "key", "all_letters").agg(F.collect_list("line").alias("lines"), F.sum("letters").alias("letters"))
        .select("host", "key", "lines", (1 - F.col("letters") / F.col("all_letters")).alias("left"))
    )


def judge_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
                    min_left: float = MIN_LEFT, **limits) -> DataFrame:
    """Statistics and verdict of every document, one row each.

    ``base_failed``: fewer than 50 words, or over half of them in repeated
    three-word windows.  ``kept``: not failed, and at least ``min_left`` of the
    letters are outside boilerplate lines.  Null and blank texts fail; repeated
    rows each get their row; a null host is a host of its own; further columns
    of ``docs`` are ignored.
    """
    # From a written table, the join can deal the copies of one text out to several tasks.
    depleted = stored(shared_lines(docs, text, host, **limits).filter(F.col("left") < min_left).select(
        "host", "key", F.lit(True).alias("depleted")), "depleted-texts")
    judged = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.col(host), F.lit("")).alias("host"),
        content_key(F.col(text)).alias("key"),
        text_statistics(F.col(text)).alias("s"),
    ).join(depleted, ["host", "key"], "left")
    failed = (F.col("s.n_words") < 50) | (100 * F.col("s.n_repeat_words") > 50 * F.col("s.n_words"))
    return judged.select("doc_id", "s.*", failed.alias("base_failed"),
                         (~failed & F.col("depleted").isNull()).alias("kept"))


def clean_documents(docs: DataFrame, text: str = "text", host: str = "source",
                    min_left: float = MIN_LEFT, **limits) -> DataFrame:
    """The documents that pass, without their boilerplate lines; all columns stay, ``n_chars`` follows the text."""
    shared = stored(shared_lines(docs, text, host, **limits), "shared-lines")
    stats = text_statistics(F.col(text))
    rows = (
        docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.col(host), F.lit("")).alias("host"),
                    content_key(F.col(text)).alias("key"), stats.alias("s"))
        .filter((F.col("s.n_words") >= 50) & (100 * F.col("s.n_repeat_words") <= 50 * F.col("s.n_words")))
        .join(shared, ["host", "key"], "left")
        .filter(F.col("left").isNull() | (F.col("left") >= min_left))
    )
    body = F.col("row")[text]
    kept_lines = F.filter(
        F.arrays_zip(F.split(body, "\n").alias("raw"), _normal_lines(body).alias("plain")),
        lambda line: ~F.array_contains(F.col("lines"), _line_key(line["plain"])),
    )
    cleaned = F.when(F.col("lines").isNull(), body).otherwise(
        F.array_join(F.transform(kept_lines, lambda line: line["raw"]), "\n"))
    rows = rows.select("row", cleaned.alias("cleaned"))
    changed = {text: F.col("cleaned"), "n_chars": F.length("cleaned").cast("long")}
    return rows.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every landed document."""
    return judge_documents(read_landed(spark, folder, "documents"))
