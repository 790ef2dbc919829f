"""Removal of lines that recur across documents, with DataFrame functions alone.

Lines are shuffled as hashes. The hashes are range-partitioned and sorted by document and position, so that the
occurrences of a line lie together in document order and even the most frequent line spreads over many tasks.
Each task streams its first occurrences in documents; of a line that crosses tasks, only their counts meet.
What comes back for a document is a bitmap of the lines it keeps, not its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.hot_keys import join_groups
from shopstream.llm.storage import stored

BLANK = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z as a-z; other letters keep their case."""
    line = F.btrim(line, F.lit(BLANK))
    return F.when(F.octet_length(line) == F.char_length(line), F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))


def named_texts(docs: DataFrame, text: str, key: str, *more: Column) -> DataFrame:
    """(doc_id, text_id, text, *more); rows that agree in the first two are one document. Null texts are empty."""
    whole = F.coalesce(docs[f"`{text}`"].cast("string"), F.lit(""))
    return docs.select(docs[f"`{key}`"].alias("doc_id"), F.xxhash64(whole).alias("text_id"), whole.alias("text"), *more)


def line_bitmaps(docs: DataFrame, min_documents: int = 2, keep_first: bool = True, text: str = "text",
                 key: str = "doc_id") -> DataFrame:
    """(doc_id, text_id, keep) of the documents that lose lines.

    A line counts as recurring if at least `min_documents` documents hold it. It loses all its lines or, with
    `keep_first`, all but the first in order of doc_id (nulls first) and position. Blank lines always stay.
    `keep` holds 64 lines a number, the first in its lowest bit, 1 for lines that stay. It ends with the last
    number that drops a line.
    """
    lines = named_texts(docs, text, key).select("doc_id", "text_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.withColumn("line", line_key(F.col("line"))).where("line <> ''")
    place = ["doc_id", "text_id", "at"]
    lines = stored(lines.select(F.xxhash64("line").alias("hash"), *place))
    ordered = lines.repartitionByRange("hash", "doc_id", "text_id").sortWithinPartitions("hash", *place)
    nth = F.row_number().over(Window.partitionBy("hash", "doc_id", "text_id").orderBy("at"))
    recurring = stored(ordered.withColumn("nth", nth).where("nth = 1").groupBy("hash")
                       .agg(F.count("*").alias("documents"), F.min(F.struct(*place)).alias("first"))
                       .where(F.col("documents") >= min_documents))
    dropped = join_groups(lines, recurring, "hash", "documents")
    if keep_first:
        dropped = dropped.where(~F.struct(*place).eqNullSafe(F.col("first")))
    words = (dropped.groupBy("doc_id", "text_id", F.shiftright("at", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, at & 63)")).alias("bits")))
    found = words.groupBy("doc_id", "text_id").agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("words"))
    untouched = F.expr("""flatten(transform(words, (w, i) -> concat(
        array_repeat(-1L, w.word - if(i = 0, 0, get(words, i - 1).word + 1)), array(~w.bits))))""")
    return found.select("doc_id", "text_id", untouched.alias("keep"))


def kept_lines(lines: str, keep: str) -> Column:
    """The lines that a bitmap keeps; all without one."""
    stays = F.expr(f"filter({lines}, (line, i) -> shiftright(coalesce(get({keep}, shiftright(i, 6)), -1L), i & 63) & 1 = 1)")
    return F.when(F.col(keep).isNull(), F.col(lines)).otherwise(stays)


def drop_recurring_lines(docs: DataFrame, min_documents: int = 2, keep_first: bool = True, text: str = "text",
                         key: str = "doc_id") -> DataFrame:
    """docs with what is left of each text, and the counts `n_lines` (before) and `n_dropped`.

    A null or empty text is one blank line and comes back empty. Rows that repeat a doc_id and its text are one
    document for the counts; each keeps its row. Columns of docs named n_lines or n_dropped give way.
    """
    bitmaps = line_bitmaps(docs, min_documents, keep_first, text, key)
    others = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    row = named_texts(docs, text, key, F.struct(*(docs[f"`{c}`"] for c in others)).alias("row"))
    row = row.select("doc_id", "text_id", "row", F.split("text", "\n").alias("lines"))
    same = (row["text_id"] == bitmaps["text_id"]) & row["doc_id"].eqNullSafe(bitmaps["doc_id"])
    kept = row.join(bitmaps, same, "left").select("row", "lines", kept_lines("lines", "keep").alias("kept"))
    columns = [(F.array_join("kept", "\n") if c == text else F.col(f"row.`{c}`")).alias(c) for c in others]
    size = F.size("lines").cast("long")
    return kept.select(*columns, size.alias("n_lines"), (size - F.size("kept")).alias("n_dropped"))
