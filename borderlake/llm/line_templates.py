"""Drop lines that recur across documents, found as templates in a fixed-depth tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from borderlake.llm.scratch import Scratch
from borderlake.sources.readers import table_path

BLANKS = r"[\x20\x09-\x0D]+"
# A word that holds a digit is a variable field: a number, a date, an address, a key.
FIELD = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"


# Scripts that put no blanks between words, from Thai to the supplementary ideographs: each character counts as a word.
DENSE = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
WORD = rf"[{DENSE}]|[\p{{L}}\p{{N}}][^\x20\x09-\x0D{DENSE}]*+"


def _branches(lines: DataFrame, depth: int) -> DataFrame:
    """``lines`` with, instead of ``line``, where it goes in the tree.

    These are hashes of its words and of its leaf, a byte per word, and the number of
    constant words.  Fields are masked if half of the words or more, and two at least,
    are constant; other lines are compared as they are.
    """
    def constant(text: str) -> Column:
        return F.regexp_count(text, F.lit(WORD))

    masked = F.when(F.col("line").rlike("[0-9]"), F.regexp_replace("line", FIELD, "*"))
    words = F.array_remove(F.split("text", BLANKS), "")
    template = (F.col("constant") >= 2) & (2 * F.col("constant") >= F.size(F.array_remove(F.split("masked", BLANKS), "")))
    return (
        lines.withColumn("masked", masked).withColumn("constant", constant("masked")).withColumn("template", template)
        .withColumns({
            "text": F.when(F.col("template"), F.col("masked")).otherwise(F.col("line")),
            "constant": F.when(F.col("template"), F.col("constant")).otherwise(constant("line")),
        })
        .withColumn("words", words)
        .withColumns({
            "line_key": F.xxhash64(F.array_join("words", " ")),
            "leaf": F.xxhash64(F.size("words"), F.array_join(F.slice("words", 1, depth), " ")),
            "codes": F.transform("words", lambda w: F.shiftright(F.xxhash64(w), 56).cast("tinyint")),
        })
        .drop("line", "masked", "template", "text", "words")
    )


def recurring_lines(
    lines: DataFrame, alike: float = 0.8, passage: int = 5, share: float = 0.003, fewest: int = 3, fewest_varying: int = 10
) -> DataFrame:
    """``(line_key, leaf, first_doc)`` of the lines whose template recurs across documents.

    ``lines(doc_id, line_key, leaf, codes, constant)`` may repeat a line of a document.
    The line of a leaf found in most documents is a template; lines that agree with it
    on a share ``alike`` of their words belong to it, and the words that differ are its
    variable fields.  The first of the other lines is the next template, and so on.

    A template of ``passage`` constant words or more recurs when two documents hold it.
    A shorter one may be chance, so it must stand in a ``share`` of all documents too, and in
    ``fewest`` at least, or ``fewest_varying`` if it has variable fields; a single word
    never recurs.  ``first_doc`` is the smallest document that holds it.

    Most leaves belong to one document.  They are left out by their keys alone, and the words'
    codes are fetched for the others, once for each line, from the first document that has it.
    """
    found_in = lines.select("leaf", "line_key", "doc_id").distinct().groupBy("leaf", "line_key").agg(
        F.count("*").alias("docs"), F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    )
    shared = found_in.groupBy("leaf").agg(F.min("first_doc").alias("low"), F.max("last_doc").alias("high")).where("low < high").select("leaf")
    wanted = found_in.join(shared, "leaf", "left_semi").withColumn("doc_id", F.col("first_doc"))
    known = wanted.join(lines.select("doc_id", "leaf", "line_key", "codes", "constant"), ["doc_id", "leaf", "line_key"]).drop("doc_id").distinct()
    agree = "size(filter(zip_with(t.codes, x.codes, (a, b) -> a = b), same -> same))"
    templates = f"""aggregate(found, slice(found, 1, 0), (known, x) ->
        IF(exists(known, t -> {agree} >= {alike} * size(x.codes)), known, array_append(known, x)))"""
    members = (
        known.groupBy("leaf").agg(F.array_sort(F.collect_list(
            F.struct((-F.col("docs")).alias("order"), "line_key", "codes", "constant", "first_doc", "last_doc"))).alias("found"))
        .withColumn("templates", F.when(F.size("found") > 1, F.expr(templates)).otherwise(F.col("found")))
        .select("leaf", "templates", F.explode("found").alias("x"))
        .withColumn("t", F.expr(f"filter(templates, t -> {agree} >= {alike} * size(x.codes))[0]"))
        .select("leaf", "x.*", F.col("t.line_key").alias("template"), F.expr(f"x.constant - size(x.codes) + {agree}").alias("same"))
    )
    whole = W.partitionBy("leaf", "template")
    total = lines.select("doc_id").distinct().count()
    return (
        members.withColumns({
            "docs": -F.sum("order").over(whole), "first_doc": F.min("first_doc").over(whole),
            "last_doc": F.max("last_doc").over(whole), "same": F.min("same").over(whole),
        })
        .where(F.col("first_doc") < F.col("last_doc"))
        .where((F.col("same") >= passage) | (F.col("same") >= 2) & (F.col("docs") >= F.greatest(
            F.lit(share * total), F.when(F.col("same") < F.size("codes"), fewest_varying).otherwise(fewest))))
        .select("line_key", "leaf", "first_doc")
    )


def drop_recurring_lines(docs: DataFrame, depth: int = 3, alike: float = 0.8, passage: int = 5, share: float = 0.003) -> DataFrame:
    """``docs`` with the lines taken out that an earlier document already has.

    Lines go down a tree of fixed depth: by their number of words, then by their
    first ``depth`` words, with words that hold digits masked where enough others
    stand beside them; ``recurring_lines`` finds the templates in its leaves.  The document with the smallest id keeps its
    lines, all others lose theirs, so that each passage stays in the data once.

    All rows and columns come back, plus ``n_lines`` and ``n_dropped`` (long), which
    replace columns of these names.  A text that loses nothing is unchanged; one
    that loses all its lines is empty.  Null texts stay null, blank lines stay, and
    rows with a null id keep their lines.  Repeated rows are treated alike.
    """
    text_key = F.xxhash64("text")
    lines = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", text_key.alias("text_key"), F.posexplode(F.split("text", "\n", -1)).alias("place", "line")
    )
    lines = Scratch(docs.sparkSession, "line-templates").keep(
        _branches(lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")), depth)
    )
    dropped = (
        lines.drop("codes", "constant").join(recurring_lines(lines, alike, passage, share), ["line_key", "leaf"]).where("doc_id > first_doc")
        .groupBy("doc_id", "text_key").agg(F.collect_set("place").alias("places"))
        .select(F.struct("doc_id", "text_key", "places").alias("__drop"))
    )
    same = (docs["doc_id"] == F.col("__drop.doc_id")) & (text_key == F.col("__drop.text_key"))
    all_lines, places = F.split(docs["text"], "\n", -1), F.col("__drop.places")
    rest = F.filter(all_lines, lambda line, place: ~F.array_contains(places, place))
    text = F.when(places.isNull(), docs["text"]).otherwise(F.array_join(rest, "\n")).alias("text")
    own = [text if c == "text" else docs[c] for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return docs.join(dropped, same, "left").select(
        *own,
        F.coalesce(F.size(F.when(docs["text"].isNotNull(), all_lines)), F.lit(0)).cast("long").alias("n_lines"),
        F.when(places.isNull(), F.lit(0)).otherwise(F.size(places)).cast("long").alias("n_dropped"),
    )


def documents_without_recurring_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with what is left of its text, and how many of its lines recur elsewhere."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    return drop_recurring_lines(docs)
