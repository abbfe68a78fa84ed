"""Line-first quality rules for plain-text documents, in built-in Spark functions only.

Every line is judged on its own: its punctuation, whether it is a navigation
bar, and whether it is a legal or site notice.  Failing lines are removed, and
a document that loses too much of its text that way is rejected.  Counts of
words, symbols, repeated lines and repeated three-word windows come first and
reject documents that are too short or mostly repeat themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm.tables import read_table

#: Space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
#: Runs of anything but the symbols that hint at markup or decoration.
NO_SYMBOLS = r"[^#*$%&|<>]+"
#: Wording of notices that sites repeat on every page.
NOTICES = (
    r"(?i)\b(all rights reserved|licensed under|released under|copyright (\(c\)|©|\d{4})|terms of (use|service)|"
    r"privacy policy|cookie policy|(accept|use[s]?) cookies|enable javascript|subscribe to our newsletter|"
    r"log ?in to (comment|continue)|share (this|on) (facebook|twitter)|back to top)\b"
)
POSITION_BITS = 31


def _without(text: Column, characters: str) -> Column:
    """``text`` less the given characters, one plain replacement for each."""
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _count(text: Column, piece: str) -> Column:
    """How often ``piece`` occurs in ``text``."""
    return (F.length(text) - F.length(F.replace(text, F.lit(piece), F.lit("")))) / len(piece)


def _is_fragment_or_notice(line: Column, max_fragment_chars: int, max_notice_chars: int) -> Column:
    """Short lines that end without punctuation, or that repeat the wording of a notice."""
    fragment = (F.length(line) <= max_fragment_chars) & ~line.rlike(r"(\p{P}\s*|^\s*)$")
    return fragment | ((F.length(line) <= max_notice_chars) & line.rlike(NOTICES))


def _is_decorated_or_menu(line: Column) -> Column:
    """Lines with symbols or doubled exclamation marks at every third word, or separators at every fifth."""
    words = _count(line, " ") + 1
    decorations = F.length(F.regexp_replace(line, NO_SYMBOLS, "")) + _count(line, "!!")
    separators = _count(line, " | ") + _count(line, " » ") + _count(line, " > ")
    return (decorations > 0.3 * words) | (separators > 0.2 * words)


def _equal_neighbours(ordered: str, pair) -> Column:
    """``pair(a, b)`` for each two neighbours of a sorted array, without nulls."""
    last = F.greatest(F.size(ordered) - 1, F.lit(0))
    return F.array_compact(
        F.zip_with(F.slice(F.col(ordered), F.lit(1), last), F.slice(F.col(ordered), F.lit(2), last), pair)
    )


def _with_repeated_words(docs: DataFrame) -> DataFrame:
    """Replace ``hashes`` (of the words) by ``n_repeat_words``: words covered by three-word windows that occur twice or more.

    Windows are compared by a 64-bit hash.  A sort of single numbers (33 bits
    of the hash, then the window's place) finds the candidates; only those are
    then compared by the whole hash, so the work stays near-linear for texts of
    any length.
    """
    windows = F.transform(
        F.slice(F.col("hashes"), F.lit(1), F.greatest(F.size("hashes") - 2, F.lit(0))),
        lambda h, i: F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2)),
    )
    packed = F.sort_array(
        F.transform("windows", lambda h, i: F.shiftleft(h, POSITION_BITS).bitwiseOR(i.cast("long")))
    )
    place = F.lit((1 << POSITION_BITS) - 1)
    pairs = _equal_neighbours(
        "packed",
        lambda a, b: F.when(
            a.bitwiseXOR(b) <= place,
            F.shiftleft(a.bitwiseAND(place), POSITION_BITS).bitwiseOR(b.bitwiseAND(place)),
        ),
    )
    likely = F.array_distinct(
        F.concat(
            F.transform("pairs", lambda x: F.shiftright(x, POSITION_BITS).cast("int")),
            F.transform("pairs", lambda x: x.bitwiseAND(place).cast("int")),
        )
    )
    exact = F.sort_array(
        F.transform("likely", lambda i: F.struct(F.get("windows", i).alias("hash"), i.alias("at")))
    )
    same = _equal_neighbours("exact", lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])))
    gained = F.aggregate(
        _equal_neighbours("starts", lambda a, b: F.least(b - a, F.lit(3)).cast("long")),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )
    return (
        docs.withColumn("windows", windows)
        .drop("hashes")
        .withColumn("packed", packed)
        .withColumn("pairs", pairs)
        .drop("packed")
        .withColumn("likely", likely)
        .drop("pairs")
        .withColumn("exact", exact)
        .drop("windows", "likely")
        .withColumn("starts", F.sort_array(F.array_distinct(F.flatten(same))))
        .drop("exact")
        .withColumn("n_repeat_words", F.when(F.size("starts") > 0, gained + 3).otherwise(F.lit(0).cast("long")))
        .drop("starts")
    )


def clean_documents(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_lost_share: float = 0.5,
    max_fragment_chars: int = 24,
    max_notice_chars: int = 240,
) -> DataFrame:
    """Judge every document and clean its text line by line.

    Returns one row per input row: ``doc_id``, the counts, ``lost_share`` (the
    share of characters on removed lines), ``clean_text``, ``base_failed`` and
    ``kept``.  A null text counts as having no words: its counts are 0, its
    clean text is empty and it is not kept.  Other input columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = docs.select("doc_id", text.alias("text"))
    bare = F.btrim(F.col("text"), F.lit(BLANKS))
    hashes = F.when(bare == "", F.array().cast("array<bigint>")).otherwise(
        F.transform(F.split(bare, BLANK_RUN), lambda word: F.xxhash64(word))
    )
    worded = F.filter("lines", lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    marked = (F.col("n_symbols") > 0) | F.contains("text", F.lit("!!")) | F.contains("text", F.lit(" » "))
    plain = F.filter("lines", lambda line: ~_is_fragment_or_notice(line, max_fragment_chars, max_notice_chars))
    kept_lines = F.when(marked, F.filter("plain", lambda line: ~_is_decorated_or_menu(line))).otherwise(F.col("plain"))
    counted = (
        base.withColumn("n_symbols", F.length(F.regexp_replace("text", NO_SYMBOLS, "")).cast("long"))
        .withColumn("lines", F.split("text", "\n"))
        .withColumn("worded", worded)
        .withColumn("n_dup_lines", (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long"))
        .drop("worded")
        .withColumn("plain", plain)
        .drop("lines")
        .withColumn("clean_text", F.array_join(kept_lines, "\n"))
        .drop("plain")
        .withColumn("n_chars", F.length("text"))
        .withColumn("lost_share", F.when(F.col("n_chars") > 0, 1 - F.length("clean_text") / F.col("n_chars")).otherwise(F.lit(0.0)))
        .withColumn("word_chars", F.length(_without(F.col("text"), BLANKS)).cast("long"))
        .withColumn("hashes", hashes)
        .withColumn("n_words", F.size("hashes").cast("long"))
        .drop("text", "n_chars")
    )
    judged = _with_repeated_words(counted)
    failed = (F.col("n_words") < min_words) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent
    )
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("lost_share") <= max_lost_share)).alias("kept"),
        "lost_share", "clean_text",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document of the corpus."""
    return clean_documents(read_table(spark, folder, "documents")).drop("clean_text")
