"""Quality rules whose limits follow the data.

Fixed cutoffs that suit one language or site reject good text of another.
Here every group of language and source gets its own limits: a mergeable
quantile sketch (KLL) of each measure is built per group where the rows are,
the sketches are merged, and the limits lie a few interquartile ranges outside
the quartiles.  Groups with few documents borrow the merged sketch of their
language, and languages with few documents that of the whole corpus.  The
limits are then joined to the documents.

Only DataFrame functions are used, and each text is measured once.

Defined cases: a null or blank text has no words and fails the base rules; a
null language or source is a group of its own; repeated rows are judged alike;
an empty table gives an empty result; other columns are ignored by
``judge_documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import SPACES, broadcast_if_small, materialise
from tessera.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Distance of a limit from its quartile, in interquartile ranges.
FENCE = 4.0
#: Documents that a group needs for limits of its own.
MIN_GROUP = 200
#: Measures compared with the group's limits, each with the least spread that
#: counts as a difference (groups of nearly constant text stay tolerant).
MEASURES = {"word_length": 1.0, "symbol_rate": 0.015, "capital_rate": 0.05, "repeated_line_rate": 0.1}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words(words: Column) -> Column:
    """Words covered by windows of ``REPEAT_WINDOW`` words that occur more than
    once in the text, the first occurrence included."""
    w = REPEAT_WINDOW

    def covered(windows: Column) -> Column:
        # Equal windows become neighbours when sorted; their starting places,
        # in order, give the length of the union of the intervals.
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _let(placed, lambda s: F.filter(
            s, lambda x, i: ((i > 0) & (F.get(s, i - 1)["h"] == x["h"])) | (F.get(s, i + 1)["h"] == x["h"])))
        starts = F.array_sort(F.transform(again, lambda x: x["i"]))
        return _let(starts, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.coalesce(F.least(F.get(p, i + 1) - x, F.lit(w)), F.lit(w))),
            F.lit(0), lambda total, n: total + n))

    hashes = F.transform(words, lambda x: F.xxhash64(x))
    windows = _let(hashes, lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - w), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(w)])))
    counted = _let(windows, lambda x: F.when(F.size(F.array_distinct(x)) == F.size(x), 0).otherwise(covered(x)))
    return F.when(F.size(words) > w, counted).otherwise(0)


def measure_documents(docs: DataFrame) -> DataFrame:
    """Counts and rates of every document, with its language and source."""
    text = F.coalesce(F.col("text"), F.lit(""))
    blank_free = F.regexp_replace(text, r"^[\x20\x09-\x0D]+", "")
    words = F.filter(F.split(blank_free, r"[\x20\x09-\x0D]+"), lambda x: x != "")
    lines = F.filter(F.split(text, "\n"), lambda x: _without(x, SPACES) != "")
    per = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    counts = docs.select(
        "doc_id", F.col("lang").alias("_lang"), F.col("source").alias("_source"),
        _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w).cast("long").alias("r"))).alias("_w"),
        F.length(_without(text, SPACES)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        (F.length(text) - F.length(_without(text, CAPITALS))).cast("long").alias("_capitals"),
        _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"),
                                       (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("d"))).alias("_l"))
    return (counts.select("doc_id", "_lang", "_source", F.col("_w.n").alias("n_words"), "word_chars", "n_symbols",
                          F.col("_l.d").alias("n_dup_lines"), F.col("_w.r").alias("n_repeat_words"), "_capitals",
                          F.col("_l.n").alias("_lines"))
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
            .withColumns({"word_length": per("word_chars", "n_words"), "symbol_rate": per("n_symbols", "word_chars"),
                          "capital_rate": per("_capitals", "word_chars"),
                          "repeated_line_rate": per("n_dup_lines", "_lines")})
            .drop("_capitals", "_lines"))


def group_limits(measured: DataFrame) -> DataFrame:
    """(_lang, _source, <measure>_low, <measure>_high) for every group present.
    Texts that fail the base rules do not shape the limits."""
    sketches = materialise(
        measured.groupBy("_lang", "_source")
        .agg(*[F.kll_sketch_agg_double(F.when(~F.col("base_failed"), F.col(m))).alias(m) for m in MEASURES],
             F.count_if(~F.col("base_failed")).alias("_n")))
    merged = [F.kll_merge_agg_double(m).alias(m) for m in MEASURES] + [F.sum("_n").alias("_n")]
    language = sketches.groupBy(F.col("_lang").alias("_l")).agg(F.struct(*merged).alias("_language"))
    corpus = sketches.agg(F.struct(*merged).alias("_corpus"))
    own = F.struct(*MEASURES, "_n")
    # One row, and one row per language.
    chosen = (sketches.join(language, F.col("_lang").eqNullSafe(F.col("_l"))).join(F.broadcast(corpus), F.lit(True))
              .select("_lang", "_source", F.when(F.col("_n") >= MIN_GROUP, own)
                      .when(F.col("_language._n") >= MIN_GROUP, F.col("_language")).otherwise(F.col("_corpus")).alias("_s")))
    limits = []
    for name, spread in MEASURES.items():
        low, high = (F.when(F.col("_s._n") > 0, F.kll_sketch_get_quantile_double(F.col(f"_s.{name}"), F.lit(q)))
                     for q in (0.25, 0.75))
        margin = FENCE * F.greatest(high - low, F.lit(spread))
        limits += [(low - margin).alias(f"{name}_low"), (high + margin).alias(f"{name}_high")]
    return chosen.select("_lang", "_source", *limits)


def judge_documents(docs: DataFrame) -> DataFrame:
    """Every document's counts, whether it fails the base rules, and whether it
    is kept: it passes them and lies within all limits of its group."""
    measured = materialise(measure_documents(docs))
    limits = broadcast_if_small(materialise(group_limits(measured)).withColumnsRenamed({"_lang": "_l", "_source": "_s"}))
    inside = ~F.col("base_failed")
    for name in MEASURES:
        inside &= F.coalesce(F.col(name).between(F.col(f"{name}_low"), F.col(f"{name}_high")), F.lit(True))
    return (measured.join(limits, F.col("_lang").eqNullSafe(F.col("_l")) & F.col("_source").eqNullSafe(F.col("_s")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    inside.alias("kept"), *MEASURES))


def judge_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts for all documents."""
    return judge_documents(read_table(spark, data_dir, "documents"))
