"""Near-duplicate lines by an exact set-similarity join, in built-in functions only.

A line is the set of its five-word runs. Two lines with a Jaccard similarity of at
least ``t`` share a run among the first ``n - ceil(t n) + 1`` of each, in whatever
order all lines agree on. Runs are ordered by rarity, so that those of common passages
come last, and lines are joined on these prefixes. Rarity is counted over all lines by
slots of hashes, a table of fixed size that every task can look up. Positions and lengths
rule out most pairs before their sets are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.joins import broadcast_if_small
from staylens.session import materialize

WORDS = 5
BLANKS = " \t\x0b\f\r"
# Slots in which occurrences of runs are counted; a power of two.
SLOTS = 1 << 18


def _lines(documents: DataFrame) -> DataFrame:
    """``id``, ``line`` (from 0) and ``content`` of every line."""
    return documents.select("id", F.posexplode(F.split("text", "\n")).alias("line", "content"))


def _with_words(lines: DataFrame, *keep: str) -> DataFrame:
    """The ``keep`` columns of ``lines`` and ``words``, the hashes of the words of each line
    that has at least five."""
    words = F.split(F.btrim("content", F.lit(BLANKS)), f"[{BLANKS}]+")
    # Exploding an array of one keeps a value from being worked out once per use.
    return lines.select(*keep, F.explode(F.array(F.transform(words, lambda word: F.xxhash64(word)))).alias("words")).where(F.size("words") >= WORDS)


def _with_runs(lines: DataFrame, *keep: str) -> DataFrame:
    """The ``keep`` columns of ``lines`` and ``runs``, the distinct hashes of the five-word
    runs of each line that has at least five words."""
    def join(left: Column | str, right: str, shift: int) -> Column:
        return F.zip_with(left, F.slice(right, shift + 1, F.size(right) - shift), lambda a, b: F.xxhash64(a, b))

    # Two words make a pair, two pairs and a word make a run.
    pairs = _with_words(lines, *keep).select(*keep, "words", F.explode(F.array(join("words", "words", 1))).alias("pairs"))
    runs = F.slice(join(join("pairs", "pairs", 2), "words", 4), 1, F.size("words") - WORDS + 1)
    return pairs.select(*keep, F.explode(F.array(F.array_distinct(runs))).alias("runs"))


def _each_run(lines: DataFrame) -> DataFrame:
    """``run``, the hashes that ``_with_runs`` gives, one row for each time a run occurs.
    Whole rows are hashed in compiled code, which the elements of an array are not."""
    a, b, c, d, e = [F.get("words", F.col("at") + k) for k in range(WORDS)]
    return (_with_words(lines).select("words", F.explode(F.sequence(F.lit(0), F.size("words") - WORDS)).alias("at"))
            .select(F.xxhash64(F.xxhash64(F.xxhash64(a, b), F.xxhash64(c, d)), e).alias("run")))


def _prefix(size: Column, similarity: float) -> Column:
    """How many of a line's first runs hold one that any similar line has among its own."""
    return size - F.ceil(size * similarity - 1e-9) + 1


def _exact_copies(lines: DataFrame) -> DataFrame:
    """For lines that occur more than once: their digest and the first place."""
    return (lines.groupBy(F.xxhash64("content").alias("a"), F.hash("content").alias("b"))
            .agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))


def _rarity(lines: DataFrame) -> Column:
    """How often the runs of each of ``SLOTS`` slots occur, as one array of levels in the
    upper 16 bits. Twice the root of a count spreads by one at any size, so a run that
    stands out in its slot shows."""
    spark = lines.sparkSession
    slots = (_each_run(lines).groupBy((F.col("run").bitwiseAND(SLOTS - 1)).alias("slot")).agg(F.count("*").alias("n"))
             .unionByName(spark.range(SLOTS).select(F.col("id").alias("slot"), F.lit(0).cast("long").alias("n")))
             .groupBy("slot").agg(F.least(F.lit(32767), F.floor(2 * F.sqrt(F.sum("n")))).cast("long").alias("level"))
             .withColumn("level", F.shiftleft("level", 48)))
    return materialize(slots.agg(F.sort_array(F.collect_list(F.struct("slot", "level"))).getField("level").alias("levels"))).scalar()


def _repeated(lines: DataFrame, documents: DataFrame, similarity: float) -> DataFrame:
    """``id`` and ``line`` of every line that is similar to an earlier one, among lines
    that all differ."""
    runs = _with_runs(lines, "id", "line")

    def key(run: Column) -> Column:
        """A run's rarity, then its hash: all lines agree on the order of keys. Arrays that
        cannot hold nulls are sorted as plain numbers, hence the default."""
        level = F.coalesce(F.get("levels", run.bitwiseAND(SLOTS - 1).cast("int")), F.lit(0).cast("long"))
        return level.bitwiseOR(F.shiftrightunsigned(run, 16))

    prefixes = materialize(runs.select("id", "line", "runs", _rarity(lines).alias("levels"))
                           .select("id", "line", F.size("runs").alias("size"), F.slice(F.sort_array(F.transform("runs", key)), 1, _prefix(F.size("runs"), similarity).cast("int")).alias("keys")))
    # Most keys occur once and pair nothing. Counting keys alone first leaves few entries to sort and join.
    shared = materialize(prefixes.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"))
    entries = materialize(prefixes.select("id", "line", "size", F.posexplode("keys").alias("place", "key")).join(broadcast_if_small(shared), "key", "left_semi"))
    # Most lines of a large group resemble its earliest one. Only the others meet the whole group.
    leaders = materialize(entries.groupBy("key").agg(F.min(F.struct("id", "line", "size", "place")).alias("first"), F.count("*").alias("n"))
                          .select("key", "first.*", "n"))
    found = materialize(_similar(entries, leaders.drop("n"), documents, similarity))
    others = materialize(entries.join(broadcast_if_small(leaders.where("n > 2").select("key")), "key", "left_semi")
                         .join(broadcast_if_small(found), ["id", "line"], "left_anti"))
    crowd = entries.join(broadcast_if_small(materialize(others.select("key").distinct())), "key", "left_semi")
    return found.unionByName(_similar(others, crowd, documents, similarity))


def _similar(later: DataFrame, earlier: DataFrame, documents: DataFrame, similarity: float) -> DataFrame:
    """``id`` and ``line`` of the lines in ``later`` that are similar to an earlier line in
    ``earlier``; both list the keys of each line's prefix with their places from 0."""
    later, earlier = later.alias("later"), earlier.alias("earlier")
    needed = F.ceil((F.col("later.size") + F.col("earlier.size")) * (similarity / (1 + similarity)) - 1e-9)
    pairs = later.join(earlier, (F.col("later.key") == F.col("earlier.key"))
                       & (F.struct("earlier.id", "earlier.line") < F.struct("later.id", "later.line"))
                       & (F.least("later.size", "earlier.size") >= F.greatest("later.size", "earlier.size") * similarity - 1e-9)
                       & (F.least(F.col("later.size") - F.col("later.place"), F.col("earlier.size") - F.col("earlier.place")) >= needed))
    pairs = materialize(pairs.select(F.col("later.id").alias("id"), F.col("later.line").alias("line"),
                                     F.col("earlier.id").alias("other_id"), F.col("earlier.line").alias("other_line")).distinct())
    # Texts take less room than their hashes, so texts travel and are hashed where they meet.
    lines = _lines(documents)
    asked = lines.join(broadcast_if_small(pairs), ["id", "line"])
    other = (lines.join(broadcast_if_small(materialize(pairs.select(F.col("other_id").alias("id"), F.col("other_line").alias("line")).distinct())), ["id", "line"], "left_semi")
             .select(F.col("id").alias("other_id"), F.col("line").alias("other_line"), F.col("content").alias("other_content")))
    both = _with_runs(asked.join(other, ["other_id", "other_line"]), "id", "line", "other_content").withColumnRenamed("runs", "own")
    both = _with_runs(both.withColumnRenamed("other_content", "content"), "id", "line", "own")
    common = F.size(F.array_intersect("runs", "own"))
    return (both.select("id", "line", (F.size("runs") + F.size("own")).alias("total"), common.alias("common"))
            .where(F.col("common") >= (F.col("total") - F.col("common")) * similarity - 1e-9)
            .select("id", "line").distinct())


def remove_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = 0.8) -> DataFrame:
    """``documents`` without the lines that are similar to an earlier one, with ``n_lines``
    and ``n_removed``, which replace columns of those names.

    Earlier means a smaller id, or the same text further up. Lines of fewer than five
    words always stay. Lines are compared as they are in the input, removed ones
    included. Null texts stay null, and rows without an id stay as they are. Of rows
    that repeat an id, each line number counts once and all rows lose the same lines.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).where("id is not null and text is not null")
    lines = _lines(rows)
    copies = broadcast_if_small(materialize(_exact_copies(lines)))
    placed = lines.join(copies, (F.xxhash64("content") == F.col("a")) & (F.hash("content") == F.col("b")), "left")
    is_first = F.col("first").isNull() | (F.col("first") == F.struct("id", "line"))
    long = F.size(F.split(F.btrim("content", F.lit(BLANKS)), f"[{BLANKS}]+")) >= WORDS
    exact = placed.where(~is_first).where(long).select("id", "line")
    near = _repeated(placed.where(is_first).select("id", "line", "content"), rows, similarity)
    gone = materialize(exact.unionByName(near).groupBy(F.col("id").alias("_gone_id")).agg(F.collect_set("line").alias("_gone")))

    base = documents.drop("n_lines", "n_removed")
    text = F.col(f"`{text_column}`").cast("string")
    split = F.split(text, "\n")
    kept = F.array_join(F.filter(F.transform(split, lambda line, i: F.when(~F.array_contains("_gone", i), line)), lambda line: line.isNotNull()), "\n")
    joined = base.join(broadcast_if_small(gone), F.col(f"`{id_column}`") == F.col("_gone_id"), "left")
    return joined.select(*[F.when(F.col("_gone").isNull(), text).otherwise(kept).alias(c) if c == text_column else F.col(f"`{c}`") for c in base.columns],
                         F.coalesce(F.size(split), F.lit(0)).alias("n_lines"), F.coalesce(F.when(F.col("_gone").isNotNull(), F.size("_gone")), F.lit(0)).alias("n_removed"))
