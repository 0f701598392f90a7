"""Document fingerprints by winnowing, in native Spark expressions.

A text is read as units: words, and single characters where there are no words
to go by, which is in scripts written without spaces and in runs of more than
``WORD_CHARS`` characters.  So the units of a passage do not depend on what
stands before it.
Every run of ``GRAM`` units is hashed, and of each ``WINDOW`` consecutive
hashes the smallest is kept with its position, the rightmost one on ties.  Two
texts that share ``GRAM + WINDOW - 1`` units in a row share the hash kept for
them, and no passage shorter than ``GRAM`` units ever matches.

Defined results: NULL text counts as empty.  A text with fewer units than a
gram keeps the hash of its characters, and one with fewer hashes than a window
keeps the smallest, so equal texts always have equal fingerprints and likeness
1.  Columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thalassa.sources.catalog import read_table

GRAM = 5
WINDOW = 4
# More than the longest compounds in use, so that one long word is no passage.
WORD_CHARS = 48

UNSPACED = "".join(rf"\p{{Is{s}}}" for s in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan"))
SPACED = rf"[^\s{UNSPACED}]"
# A whole word, or else one character.
UNIT = rf"(?<!{SPACED}){SPACED}{{1,{WORD_CHARS}}}+(?!{SPACED})|\S"

# A kept gram is one long: 31 bits of hash, then 32 bits that fall as the
# position grows, so that the smallest long is the smallest hash, rightmost.
POSITIONS = (1 << 32) - 1

# Neighbours are found within ranges of ids, this many per shuffle partition.
RANGES_PER_PARTITION = 4


def _packed(hashed: Column, position: Column) -> Column:
    return F.shiftleft(F.shiftrightunsigned(hashed, 33), 32) + (F.lit(POSITIONS) - position)


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _starts(count: Column) -> Column:
    """``1 .. count``, and at least 1."""
    return F.sequence(F.lit(1), F.greatest(count, F.lit(1)))


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The kept grams of ``text``, in text order, as packed hashes and positions.

    Read them with :func:`gram_hashes` and :func:`gram_positions`.
    """
    text = F.coalesce(text, F.lit(""))

    def hashes(units: Column) -> Column:
        grams = F.transform(
            _starts(F.size(units) - (gram - 1)),
            lambda i: _packed(F.xxhash64(F.slice(units, i, gram)), i.cast("long") - 1),
        )
        return F.when(F.size(units) < gram, F.array(_packed(F.xxhash64(text), F.lit(0).cast("long")))).otherwise(grams)

    def minima(hashed: Column) -> Column:
        windows = _starts(F.size(hashed) - (window - 1))
        return F.array_distinct(F.transform(windows, lambda i: F.array_min(F.slice(hashed, i, window))))

    units = F.regexp_extract_all(text, F.lit(UNIT), F.lit(0))
    return _bound(_bound(units, hashes), minima)


def gram_hashes(kept: Column) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(kept, lambda x: F.shiftright(x, 32).cast("int")))


def gram_positions(kept: Column) -> Column:
    """The 0-based unit positions of the kept grams, in text order."""
    return F.transform(kept, lambda x: F.lit(POSITIONS) - x.bitwiseAND(F.lit(POSITIONS)))


def likeness(a: Column, b: Column) -> Column:
    """Share of the hashes of two fingerprints that both have, 0 to 1."""
    return _bound(F.size(F.array_intersect(a, b)), lambda common: common / (F.size(a) + F.size(b) - common))


def digest(kept: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits, equal for equal fingerprints."""
    return F.lower(F.concat(*(F.lpad(F.hex(F.xxhash64(F.lit(seed), kept)), 16, "0") for seed in (0, 1))))


def beside_next(docs: DataFrame) -> tuple[DataFrame, Callable[[str], Column]]:
    """Documents laid out so that each can see the next one in descending
    ``doc_id`` order; the first document follows the last.

    Returns the rows and a function that gives the next row's value of a
    column.  Rows lie in ranges of ids, and the highest document of a range is
    also a guest (``guest`` true) of the range above, whose lowest document it
    follows.  So no window spans the table.  Drop the guests at the end.
    """
    ranges = RANGES_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges + 1)]
    tops = sorted(set(docs.select(F.percentile_approx("doc_id", shares, 100 * ranges)).first()[0] or [0]))
    bounds = F.split(F.lit(",".join(map(str, tops))), ",").cast("array<long>")
    # The number of tops below an id, by binary search.
    steps = F.array(*(F.lit(1 << b) for b in reversed(range(len(tops).bit_length()))))
    below = F.aggregate(
        steps,
        F.lit(0),
        lambda found, step: F.when(F.get(bounds, found + step - 1) < F.col("doc_id"), found + step).otherwise(found),
    )
    rows = docs.withColumn("range", F.least(below, F.lit(len(tops) - 1)))
    home = F.struct("range", F.lit(False).alias("guest"))
    visit = F.struct(((F.col("range") + 1) % len(tops)).alias("range"), F.lit(True).alias("guest"))
    is_top = F.col("doc_id") == F.get(bounds, "range")
    seats = F.explode(F.when(is_top, F.array(home, visit)).otherwise(F.array(home))).alias("seat")
    order = Window.partitionBy("range").orderBy("guest", F.desc("doc_id"), "text")
    return rows.select(*docs.columns, seats).select(*docs.columns, "seat.*"), lambda column: F.lead(column).over(order)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy of it, with their likeness.

    The edited copy has the last ``floor(n / 2)`` of its ``n`` characters
    replaced by as many from the start of the next document in descending
    ``doc_id`` order, or by all of it if it is shorter.  Returns ``doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``; ``near_next`` is the likeness to the next document's text.
    """
    rows, following = beside_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    changed = F.floor(F.col("n_chars") / 2).cast("int")
    head = F.substring("text", F.lit(1), F.col("n_chars").cast("int") - changed)
    rows = (
        rows.withColumn("n_chars", F.length("text").cast("long"))
        .withColumn("next_text", F.coalesce(following("text"), F.lit("")))
        .withColumn("edited", F.concat(head, F.substring("next_text", F.lit(1), changed)))
        .select("range", "guest", "doc_id", "text", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                winnow(F.col("text")).alias("kept"), winnow(F.col("edited")).alias("edited_kept"))
        .select("*", gram_hashes(F.col("kept")).alias("hashes"), gram_hashes(F.col("edited_kept")).alias("edited_hashes"))
        .withColumn("next_hashes", following("hashes"))
    )
    return rows.where(~F.col("guest")).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        digest(F.col("kept")).alias("fingerprint"),
        digest(F.col("edited_kept")).alias("edited_fingerprint"),
        likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"),
    )


def compare_with_edits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints and likeness for every document in the ``documents`` table."""
    return compare_with_edits(read_table(spark, data_dir, "documents"))
