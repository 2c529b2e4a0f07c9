"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_root, scratch_path

#: White space that separates words: space and the control characters tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"
#: Values in the lists of a broadcast table, 16 MB of them at most.
MAX_ITEMS = 2_000_000
WORD = r"[^\x20\x09-\x0D]+"


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder, so later passes read
    the stored rows and a lost executor never repeats the work before them."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Like ``materialise``, for large tables: written by column and compressed,
    which takes a fraction of the disk, and later passes read only their columns."""
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000, items: Column | None = None) -> DataFrame:
    """``df`` marked for broadcast when a count shows it has at most
    ``max_rows`` narrow rows; beyond that the join is left to shuffle.  For rows
    with lists, ``items`` is the number of values in them, and ``MAX_ITEMS`` bounds these."""
    if items is None:
        return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
    rows, listed = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(items), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and listed <= MAX_ITEMS else df


def whole_rows(docs: DataFrame) -> DataFrame:
    """All columns as the single column ``row``, so that columns which an
    operator adds can't clash with them."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))


def word_count(text: Column) -> Column:
    """Number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def unit_uniform(*columns: Column | str, seed: int) -> Column:
    """A reproducible number strictly between 0 and 1 drawn from a row's values."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return (bits + F.lit(0.5)) / F.lit(float(2**53))


def bounded_sample(df: DataFrame, rows: int, seed: int) -> DataFrame:
    """At most ``rows`` rows, chosen by a hash of ``doc_id``.  The rows are
    thinned where they lie, to about twice as many as wanted, so what is sorted
    in one place does not grow with the table."""
    share = 2 * rows / max(df.count(), 1)
    return df.where(unit_uniform("doc_id", seed=seed) < share).orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(rows)


def limit_arrow_batches(spark: SparkSession, rows: int = 1000, size: str = "8m") -> None:
    """Bound what a Python worker holds at once: long texts come in batches of
    few rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
