"""Removal of passages of several lines that repeat across a corpus.

A passage repeats if two lines or more, one after the other, occurred before.  Every run
of two lines is hashed at every place, whatever stands around it.  All runs of two lines
inside a longer passage repeat as well, so together they cover the passage from its first
to its last line.  Runs with equal hashes are compared byte by byte, and all but the first
occurrence are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.tables import read_table, saved

MIN_LINES = 2
WHITE = " \t\n\r\v\f"
#: Orders rows without an id behind all others.
NO_ID = 2**63 - 1


def identified(docs: DataFrame) -> DataFrame:
    """``id, digest, doc_id, text``: rows count as one document only if both id and text are equal."""
    known = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id")
    return docs.select(known, F.xxhash64("text").alias("digest"), "doc_id", F.col("text").cast("string").alias("text"))


def lines_of(text: Column | str) -> Column:
    """The lines of a text; joined by line feeds they give it again.  A blank line belongs to the line before it."""
    return F.split(text, r"\n(?=[^\S\n]*\S)", -1)


def bare(lines: Column | str) -> Column:
    """Lines without white space at their ends, which makes no difference between passages."""
    return F.transform(lines, lambda line: F.rtrim(line, F.lit(WHITE)))


def repeated_runs(rows: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """``id, digest, runs`` of the documents with runs of ``min_lines`` lines that occur several times.

    Each run has its ``place``, two hashes and whether it is ``later`` than the first
    occurrence, which has the smallest id, digest and place.  Overlaps with the first are left out.
    """
    # A generator between the steps keeps the optimizer from repeating the first for each element of the second.
    lines = rows.filter("text IS NOT NULL").select("id", "digest", F.inline(F.array(F.struct(bare(lines_of("text")).alias("lines")))))
    starts = f"slice(lines, 1, greatest(size(lines) - {min_lines - 1}, 0))"
    runs = lines.select("id", "digest", F.posexplode(F.expr(f"transform({starts}, (x, i) -> slice(lines, i + 1, {min_lines}))")).alias("place", "run"))
    # Only the first line of a text can be blank.
    runs = saved(runs.filter("run[0] <> ''").select("id", "digest", "place", F.xxhash64("run").alias("a"), F.xxhash64(F.lit(1), "run").alias("b")))
    firsts = runs.groupBy("a", "b").agg(F.min(F.struct("id", "digest", "place")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    same = F.expr("id = first.id AND digest = first.digest")
    found = runs.join(firsts, ["a", "b"]).filter(~same | F.expr(f"place = first.place OR place >= first.place + {min_lines}"))
    run = F.struct("place", "a", "b", (~same | F.expr("place > first.place")).alias("later"))
    return found.groupBy("id", "digest").agg(F.sort_array(F.collect_set(run)).alias("runs"))


def unequal_runs(found: DataFrame, min_lines: int) -> list[tuple[int, int]]:
    """Hashes shared by runs whose texts differ: in practice none, whatever the size of the corpus."""
    lines = found.filter("runs IS NOT NULL").select("runs", F.inline(F.array(F.struct(bare(lines_of("text")).alias("lines")))))
    texts = lines.select(F.inline(F.expr(f"transform(runs, r -> struct(r.a AS a, r.b AS b, array_join(slice(lines, r.place + 1, {min_lines}), '\\n') AS run))")))
    unequal = texts.groupBy("a", "b").agg(F.min("run").alias("low"), F.max("run").alias("high")).filter("low <> high")
    return [(r["a"], r["b"]) for r in unequal.collect()]


def without_repeated_passages(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """``doc_id, text, removed_chunks`` for every row of ``docs``, repeated passages cut out.

    Rows that share a ``doc_id`` are documents of their own unless their texts are equal
    too; such copies count as one and stay alike.  Rows without ``doc_id`` come last.  NULL
    texts stay NULL, a text that consists of repeats becomes empty.  ``removed_chunks``
    counts the passages removed.  Other columns are ignored; an empty table stays empty.
    """
    rows = identified(docs)
    # Texts meet their repeats once; comparing and cutting read the result.
    found = saved(rows.join(repeated_runs(rows, min_lines), ["id", "digest"], "left").select("doc_id", "text", "runs"))
    later = F.filter("runs", lambda r: r["later"])
    for a, b in unequal_runs(found, min_lines):
        later = F.filter(later, lambda r, a=a, b=b: (r["a"] != a) | (r["b"] != b))
    places = F.transform(later, lambda r: r["place"])
    cut = F.when(F.size(later) > 0, F.struct(places.alias("places"), lines_of("text").alias("lines")))
    # What stays lies between the end of one removed run and the start of the next.
    kept = f"""
        array_join(flatten(zip_with(
            concat(array(0), transform(cut.places, p -> p + {min_lines})), concat(cut.places, array(size(cut.lines))),
            (a, b) -> slice(cut.lines, a + 1, greatest(b - a, 0)))), '\\n')
    """
    passages = f"size(filter(cut.places, (p, i) -> i = 0 OR p > cut.places[i - 1] + {min_lines}))"
    return found.select("doc_id", "text", F.inline(F.array(F.struct(cut.alias("cut"))))).select(
        "doc_id",
        F.when(F.col("cut").isNull(), F.col("text")).otherwise(F.expr(kept)).alias("text"),
        F.when(F.col("cut").isNull(), 0).otherwise(F.expr(passages)).alias("removed_chunks"),
    )


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The texts of ``documents`` without passages of two lines or more that an earlier document has."""
    return without_repeated_passages(read_table(spark, folder, "documents"))
