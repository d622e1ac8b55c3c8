"""Remove runs of lines that occur before, in the same document or another.

A run counts from two lines with text and ``LEAST_CHARS`` characters on.  Most repeats are
found by chunks: a document is cut wherever a hash that rolls over its line hashes is lower
than at the lines before and after.  A passage is so cut at the same lines wherever it
stands, and chunks that recur anywhere are told by comparing their text.

What is left are the ends of long passages, and short ones without a whole chunk.  Every
run is covered by its shortest parts that still count: those that cannot end earlier and
those that cannot begin later.  Copies of a run have the same parts, too, so the parts
outside repeated chunks are grouped by their hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolake.llm.batches import other_columns
from promolake.session import job_dir

LEAST_CHARS = 100

#: A line feed before a line with text; blank lines stay with the line before them.
NEXT_LINE = r"\n(?=[^\S\n]*+\S)"
#: From a line with text to the end of the first line that makes the run long enough.
SHORTEST_RUN = (
    rf"(?dm)^(?=[^\S\n]*+\S)(?=((?:.{{{LEAST_CHARS - 1},}}+\n\s*+\S"
    rf"|(?!.{{{LEAST_CHARS - 1}}})[\s\S]{{{LEAST_CHARS}}}(?:(?<=\S[^\S\n]{{0,{LEAST_CHARS}}})|\s*+\S)).*))")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def text_lines(text: Column) -> Column:
    """The lines with text, each with the blank lines after it; joined by line feeds they are the text again."""
    return F.split(text, NEXT_LINE)


def chunk_starts(lines: Column, blank: Column) -> Column:
    """The lines at which chunks begin: the first one with text, and each where the rolling hash has a minimum."""

    def rolled(hashes: Column) -> Column:
        return F.transform(hashes, lambda h, i: F.xxhash64(F.get(hashes, i - 1), h))

    def lowest(hashes: Column) -> Column:
        cuts = F.transform(hashes, lambda h, i: F.when(
            (i == blank) | ((i > blank) & (h < F.get(hashes, i - 1)) & (h < F.get(hashes, i + 1))), i))
        return F.array_compact(cuts)

    return let(let(F.transform(lines, lambda x: F.xxhash64(x)), rolled), lowest)


def held(lines: Column, first: Column, last: Column) -> Column:
    """The text from one line to another, without the blank lines after it."""
    return F.concat_ws("\n", F.array_join(F.slice(lines, first + 1, last - first), "\n"), F.substring_index(F.get(lines, last), "\n", 1))


def line_parts(text: Column) -> Column:
    """The chunks and the shortest runs that count, each with the numbers of its first and last line and a hash.

    Runs have a second hash, ``check``, and ``around``, the first line of the chunk that
    holds them whole, if there is one.
    """

    def part(first: Column, last: Column, digest: Column, check: Column, around: Column) -> Column:
        return F.struct(first.alias("first"), last.alias("last"), digest.alias("hash"), check.cast("int").alias("check"), around.cast("int").alias("around"))

    def runs(lines: Column, ends: Column, blank: Column, around: Column) -> Column:
        def run(first: Column, last: Column) -> Column:
            own = F.get(around, first - blank)
            return let(held(lines, first, last), lambda t: part(first, last, F.xxhash64(t), F.hash(t), F.when(own == F.get(around, last - blank), own)))

        # the lines before the next run's end are the ends of runs that cannot begin later
        return F.flatten(F.transform(ends, lambda end, i: F.transform(
            F.sequence(end, F.greatest(end, F.coalesce(F.get(ends, i + 1), F.size(lines)) - 1)), lambda last: run(i + blank, last))))

    def chunks(lines: Column, starts: Column) -> Column:
        def chunk(first: Column, last: Column) -> Column:
            none = F.lit(None)
            return let(held(lines, first, last), lambda t: F.when(
                (last > first) & (F.length(t) >= LEAST_CHARS), part(first, last, F.xxhash64(t), none, none)))

        return F.array_compact(F.transform(starts, lambda first, i: chunk(first, F.coalesce(F.get(starts, i + 1), F.size(lines)) - 1)))

    def ends(blank: Column) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(SHORTEST_RUN), F.lit(1)), lambda run, i: i + blank + F.regexp_count(run, F.lit(r"\n\s*+")))

    def both(lines: Column, blank: Column, starts: Column) -> Column:
        around = F.flatten(F.transform(starts, lambda first, i: F.array_repeat(first, F.coalesce(F.get(starts, i + 1), F.size(lines)) - first)))
        return F.concat(chunks(lines, starts), let(around, lambda a: let(ends(blank), lambda e: runs(lines, e, blank, a))))

    # blank lines at the start of a text come as a line of their own
    return let(text_lines(text), lambda lines: let(F.when(lines[0].rlike(r"\S"), 0).otherwise(1), lambda blank: let(
        chunk_starts(lines, blank), lambda starts: both(lines, blank, starts))))


def repeated_chunks(chunks: DataFrame, docs: DataFrame) -> DataFrame:
    """Chunks that occur before, by ``doc_id``, ``first`` and ``last``: all places of equal text but the first."""
    several = chunks.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    met = chunks.join(several, "hash", "left_semi")
    asked = met.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "hash")).alias("asked"))
    texts = docs.join(asked, "doc_id").select("doc_id", F.explode(let(text_lines(F.col("text")), lambda lines: F.transform(
        "asked", lambda c: F.struct(c["hash"].alias("hash"), held(lines, c["first"], c["last"]).alias("chunk"))))).alias("one")).select("doc_id", "one.*")
    same = texts.groupBy("hash", "chunk").agg(F.min("doc_id").alias("home"))
    # a hash of different texts tells nothing; their lines are left to the shortest runs
    homes = same.groupBy("hash").agg(F.count("*").alias("texts"), F.min("home").alias("home")).where("texts = 1")
    places = met.groupBy("hash", "doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("places"))
    again = F.when(F.col("doc_id") == F.col("home"), F.slice("places", 2, F.size("places"))).otherwise(F.col("places"))
    return places.join(homes, "hash").select("doc_id", F.inline(again))


def repeated_runs(runs: DataFrame) -> DataFrame:
    """Runs that occur before, by ``doc_id``, ``first`` and ``last``."""
    repeated = runs.groupBy("hash", "check").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "last")).alias("home")).where("n > 1").drop("n")
    return runs.join(repeated, ["hash", "check"]).where("doc_id != home.doc_id or first > home.last").select("doc_id", "first", "last")


def without(lines: Column, ranges: Column) -> Column:
    """The text without these ranges of lines, and how many runs they form; neither firsts nor lasts decrease."""
    begins = F.transform(F.filter(ranges, lambda r, i: (i == 0) | (r["first"] > F.get(ranges, i - 1)["last"] + 1)), lambda r: r["first"])
    ends = F.transform(F.filter(ranges, lambda r, i: F.coalesce(F.get(ranges, i + 1)["first"] > r["last"] + 1, F.lit(True))), lambda r: r["last"] + 1)

    def kept(begins: Column, ends: Column) -> Column:
        between = F.transform(F.concat(F.array(F.lit(0)), ends), lambda start, i: F.slice(
            lines, start + 1, F.coalesce(F.get(begins, i), F.size(lines)) - start))
        return F.struct(F.array_join(F.flatten(between), "\n").alias("text"), F.size(begins).alias("removed_chunks"))

    return let(begins, lambda b: let(ends, lambda e: kept(b, e)))


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Remove each line of ``text`` in a run of lines that also occurs before it: in a document of lower ``doc_id``, or further up.

    Returns the remaining ``text``, ``removed_chunks``, the number of runs removed, and
    ``row``, a struct of the columns other than ``text``.  The first place of every line
    stays.  No two documents may share a ``doc_id``, except null: those are unchanged.  A
    null text becomes an empty one.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), other_columns(docs).alias("row"))
    stored = job_dir(docs.sparkSession, "line_chunks")
    known = docs.where("doc_id is not null")
    known.select("doc_id", F.explode(line_parts(F.col("text"))).alias("part")).select("doc_id", "part.*").write.parquet(f"{stored}/parts")
    parts = docs.sparkSession.read.parquet(f"{stored}/parts")
    repeated_chunks(parts.where("check is null"), known.select("doc_id", "text")).write.parquet(f"{stored}/chunks")
    chunks = docs.sparkSession.read.parquet(f"{stored}/chunks")
    # copies inside a repeated chunk go with it, and its first place still has them
    left = parts.where("check is not null").join(chunks.select("doc_id", F.col("first").alias("around")), ["doc_id", "around"], "left_anti")
    again = chunks.unionByName(repeated_runs(left))
    ranges = again.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges"))
    result = let(text_lines(F.col("text")), lambda lines: let(F.col("ranges"), lambda r: without(lines, r)))
    same = F.struct("text", F.lit(0).alias("removed_chunks"))
    return docs.join(ranges, "doc_id", "left").select(
        "row", F.when(F.col("ranges").isNull(), same).otherwise(result).alias("result")).select("row", "result.*")
