"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint is an ascending array of the ``size`` smallest distinct hashes
(bottom-k sketch). Fingerprints of parts merge into that of the whole, and two of
them estimate resemblance, containment and the number of distinct shingles.
Everything here is a column expression that Spark evaluates itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SIZE = 256
MAX_RANGES = 50_000


def fingerprint(text: Column, width: int = SHINGLE_WORDS, size: int = SIZE) -> Column:
    """The ``size`` smallest distinct hashes of ``width`` consecutive words.

    Words end at white space. A shorter text has one shingle, all its words; null,
    empty and blank texts have none and get an empty array.
    """
    hashes = F.transform(F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    return _smallest(_shingles(hashes, width), size)


def _shingles(words: Column, width: int) -> Column:
    held = F.array(words)  # the array is evaluated once and then bound to a name

    def shingled(w: Column) -> Column:
        at = F.sequence(F.lit(0), F.greatest(F.size(w) - width, F.lit(0)))
        each = F.transform(at, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))
        return F.when(F.size(w) > 0, each).otherwise(F.array().cast("array<bigint>"))

    return F.get(F.transform(held, shingled), F.lit(0))


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two parts together (shingles across their border aside)."""
    return _smallest(F.concat(a, b), size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated Jaccard similarity of two shingle sets; 1 for two empty ones."""
    shared = F.size(F.array_intersect(F.array_intersect(a, b), merged(a, b, size)))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(shared / F.size(merged(a, b, size)))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = (F.element_at(a, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second one has; 1 for an empty first one."""
    union = distinct_shingles(merged(a, b, size), size)
    share = resemblance(a, b, size) * union / distinct_shingles(a, size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(share, F.lit(1.0)))


def as_text(a: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def _number_below(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are less than ``value``, by binary search."""
    if not bounds:
        return F.lit(0)
    held = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")  # becomes one constant
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(held, at + step - 1) < value, at + step).otherwise(at))


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited form of it, to watch how likeness falls with edits.

    Returns ``id_col``, ``text``, ``edited`` (the last half of the characters replaced
    by the next document's first ones), ``sketch``, ``edited_sketch`` and ``next_sketch``. The
    next document has the next higher id; after the last comes the first. A null text
    is empty, rows of one id follow each other by text, rows without an id are left out.

    Ids are cut into at most ``MAX_RANGES`` ranges of about as many rows, each read in order by one task. The
    first row of a range also goes to the end of the range before, so that no task
    needs two ranges. The ranges' bounds are few enough to be sent to every task.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    docs = docs.where("doc IS NOT NULL")
    ranges = min(MAX_RANGES, 1 + docs.count() // 1000)
    shares = [k / ranges for k in range(1, ranges)]
    bounds = sorted(set(docs.agg(F.percentile_approx("doc", shares, max(10_000, 10 * ranges))).first()[0])) if shares else []
    docs = docs.withColumn("part", _number_below(F.col("doc"), bounds))
    before = "coalesce(lag(part) OVER (ORDER BY part), max(part) OVER ())"
    firsts = docs.groupBy("part").agg(F.min("doc").alias("doc")).selectExpr("part", "doc", f"{before} AS before")
    own, guest = "named_struct('part', part, 'guest', false)", "named_struct('part', before, 'guest', true)"
    placed = docs.join(F.broadcast(firsts), ["part", "doc"], "left").selectExpr(
        "doc", "text", f"inline(CASE WHEN before IS NULL THEN array({own}) ELSE array({own}, {guest}) END)"
    )
    after = "OVER (PARTITION BY part ORDER BY guest, doc, text)"
    half = "CAST(char_length(text) DIV 2 AS INT)"
    edited = f"concat(substring(text, 1, char_length(text) - {half}), substring(next_text, 1, {half}))"
    return (
        placed.withColumn("next_text", F.expr(f"lead(text) {after}"))
        .withColumn("edited", F.when(F.col("guest"), "").otherwise(F.expr(edited)))
        .withColumn("sketch", fingerprint(F.col("text")))
        .withColumn("next_sketch", F.expr(f"lead(sketch) {after}"))
        .where("NOT guest")
        .withColumn("edited_sketch", fingerprint(F.col("edited")))
        .select(F.col("doc").alias(id_col), "text", "edited", "sketch", "edited_sketch", "next_sketch")
    )
