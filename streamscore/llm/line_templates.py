"""Dropping lines whose template recurs across documents.

Lines are parsed like log messages. Words with digits are variable fields. A
tree of fixed depth routes a line by its number of words, then by its leading
words. Lines in one leaf that agree with a line like many others in enough
positions share its template, so words that vary within it are generalised
away; a leaf has as many templates as it has such lines. A template found in
enough different texts is boilerplate: its first line stays, the others go.
A template must keep fixed words in half of its positions; lines with fewer,
such as rows of figures, only share a template with exact copies. A long line
is a passage, of which exact copies in two texts are enough.

Everything is DataFrame functions. Only hashes are grouped until few leaves
are left: a leaf with too few lines can't hold a recurring template. The joins are
merge joins at every size, as neither of their sides is bounded.

Documents are stored once, in a table bucketed by block, and stay there. What
belongs to them comes to their block, so no text is shuffled.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.session import run_folder
from streamscore.sources.tables import read_table, write_side_table

FIELD = "<*>"  # stands for a word with digits
LEADING_WORDS = 3  # depth of the tree below the word count
SIMILARITY = 0.8  # share of positions in which a line agrees with its template
MIN_TEXTS = 10  # different texts that make a template recurring
BLOCK_BITS = 9  # a block has 2 ** BLOCK_BITS documents at most
LONG_LINE, LONG_TEXTS = 50, 2  # words of a long line, and different texts that make it recurring


def block_of(row: str) -> Column:
    """The block of a stored document, from its number."""
    return F.shiftright(row, BLOCK_BITS)


def stored_rows(docs: DataFrame, folder: str) -> tuple[DataFrame, str]:
    """(doc, row, block) with each row of ``docs`` as a struct and its number, stored
    in a table bucketed by block; and the name of that table."""
    table, spark = f"documents_{uuid.uuid4().hex}", docs.sparkSession
    (docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
     .withColumn("block", block_of("row"))
     .write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block")
     .option("path", f"{folder}/documents").option("compression", "zstd").saveAsTable(table))
    return spark.table(table), table


def with_own(stored: DataFrame, rows: DataFrame, value: str | Column, how: str) -> DataFrame:
    """``stored`` with ``found``: the different values that ``rows`` (row, ...) has for
    each document, joined by block."""
    buckets = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = (rows.withColumn("block", block_of("row")).repartition(buckets, "block")
              .groupBy("block", "row").agg(F.collect_set(value).alias("values"))
              .groupBy("block").agg(F.map_from_entries(F.collect_list(
                  F.struct("row", "values"))).alias("found")))
    return stored.join(blocks.hint("merge"), "block", how).withColumn(
        "found", F.try_element_at("found", F.col("row")))


def with_words(lines: DataFrame) -> DataFrame:
    """``lines`` with ``size``, the words of ``line``, and ``words``: these with
    fields generalised, or the line itself as the only word where fewer than half
    would stay fixed."""
    fields = F.split(F.regexp_replace(F.trim("line"), r"\S*\d\S*", FIELD), r"\s+")
    fixed = F.size(F.filter("fields", lambda word: word != FIELD))
    return lines.withColumn("fields", fields).withColumns({
        "size": F.size("fields"), "words": F.when(2 * fixed >= F.size("fields"), F.col("fields"))
        .otherwise(F.array(F.trim("line")))}).drop("fields")


def line_places(texts: DataFrame) -> DataFrame:
    """(row, pos, leaf, copy) per line of ``texts`` (row, text) that isn't blank, and
    once more per long line, as ``copy`` in a leaf of its exact copies. What else
    describes a line is read when its leaf turns out to be busy."""
    lines = texts.select("row", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    template = F.struct(F.xxhash64(F.size("words"), F.slice("words", 1, LEADING_WORDS)).alias("leaf"),
                        F.lit(False).alias("copy"))
    copy = F.struct(F.xxhash64(F.trim("line")).alias("leaf"), F.lit(True).alias("copy"))
    return (with_words(lines.where(F.trim("line") != ""))
            .select("row", "pos", F.explode_outer(F.array(
                template, F.when(F.col("size") >= LONG_LINE, copy))).alias("line"))
            .where("line is not null").select("row", "pos", "line.*"))


def described_lines(places: DataFrame, stored: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``places`` (row, pos, leaf, copy, needed) with the document's id, text_hash,
    and form, a hash of the line's words that copies lack."""
    text = F.col("doc")[text_col]
    found = with_own(stored, places, F.struct("pos", "leaf", "copy", "needed"), "inner").where(
        "found is not null").select("row", F.col("doc")[id_col].alias("id"), F.xxhash64(text).alias(
            "text_hash"), "found", F.split(text, "\n").alias("lines"))
    lines = found.select("row", "id", "text_hash", F.explode_outer(F.transform("found", lambda one: F.struct(
        one.alias("at"), F.get("lines", one["pos"]).alias("line")))).alias("one"))
    return with_words(lines.select("row", "id", "text_hash", "one.at.*", "one.line")).select(
        "row", "id", "text_hash", "pos", "leaf", "needed",
        F.when(~F.col("copy"), F.xxhash64("words")).alias("form"))


def line_forms(lines: DataFrame, stored: DataFrame, text_col: str) -> DataFrame:
    """(leaf, form, words, n lines) of ``lines``. The words of each form are read
    from one of its documents, so no other line's words are moved."""
    firsts = lines.groupBy("leaf", "form").agg(
        F.min(F.struct("row", "pos")).alias("at"), F.count(F.lit(1)).alias("n")).select(
            "at.row", F.struct("at.pos", "leaf", "form", "n").alias("wanted"))
    found = with_own(stored, firsts, "wanted", "inner").where("found is not null").select(
        "found", F.split(F.col("doc")[text_col], "\n").alias("lines"))
    return with_words(found.select(F.explode(F.transform("found", lambda one: F.struct(
        one["leaf"].alias("leaf"), one["form"].alias("form"), one["n"].alias("n"),
        F.get("lines", one["pos"]).alias("line")))).alias("one")).select("one.*")).select(
            "leaf", "form", "words", "n")


def alike(left: str, right: str, similarity: float) -> Column:
    """Whether two lines of one length are equal, or agree in enough positions
    and in fixed words in half of them."""
    same = F.filter(F.zip_with(left, right, lambda a, b: F.when(a == b, a)), F.isnotnull)
    fixed = F.filter(same, lambda word: word != FIELD)
    return (F.col(left) == F.col(right)) | (
        (F.size(same) >= F.lit(similarity) * F.size(left)) & (2 * F.size(fixed) >= F.size(left)))


def parts(similarity: float) -> Column:
    """Hashes of every n-th word, with n so large that two lines that are alike
    have one in common."""
    n = F.floor(F.lit(1 - similarity + 1e-9) * F.size("words")).cast("int") + 1
    return F.transform(F.sequence(F.lit(0), n - 1), lambda part: F.xxhash64(
        part, F.filter("words", lambda _, at: at % n == part)))


def templates(forms: DataFrame, similarity: float, min_lines: int, folder: str) -> DataFrame:
    """(leaf, form, template) of ``forms`` (leaf, form, words, n lines) whose
    template has ``min_lines`` lines or more.

    In each round a form is a centre if no form like it may have more lines
    like itself. Forms like a centre take its template and leave; a centre with
    too few is none again. The rounds end when no form can be a centre."""
    left, found = forms.withColumn("tried", F.lit(False)), []
    while True:
        at = f"{folder}/{len(found)}"
        left = write_side_table(left.withColumn("parts", parts(similarity)), f"{at}-left")
        keyed = left.select("leaf", "form", "n", F.explode("parts").alias("part"))
        shared = keyed.groupBy("leaf", "part").agg(F.sum("n").alias("shared"))
        most = keyed.join(shared, ["leaf", "part"]).groupBy("leaf", "form").agg(
            (F.sum(F.col("shared") - F.col("n")) + F.first("n")).alias("most"))
        able = left.where("not tried").join(most.where(F.col("most") >= min_lines), ["leaf", "form"])
        seeds = able.select("leaf", F.explode("parts").alias("part"), F.struct(
            "most", "form").alias("seed")).groupBy("leaf", "part").agg(F.max("seed").alias("seed"))
        # Words follow once per pair of forms, not once per part.
        pairs = keyed.join(seeds, ["leaf", "part"]).select(
            "leaf", "form", "n", "seed.most", F.col("seed.form").alias("centre")).distinct()
        words = left.select("leaf", "form", "words")
        centre_words = words.toDF("leaf", "centre", "centre_words")
        choice = (pairs.join(words, ["leaf", "form"]).join(centre_words, ["leaf", "centre"])
                  .where(alike("words", "centre_words", similarity))
                  .groupBy("leaf", "form").agg(F.first("n").alias("n"), F.max(F.struct(
                      "most", "centre")).alias("seed"))
                  .select("leaf", "form", "n", F.col("seed.centre").alias("template")))
        choice = write_side_table(choice, f"{at}-choice")
        centres = choice.groupBy("leaf", "template").agg(
            F.sum("n").alias("lines"), F.max(F.col("form") == F.col("template")).alias("centre")
        ).where("centre").select("leaf", "template", (F.col("lines") >= min_lines).alias("full"))
        centres = write_side_table(centres, f"{at}-centres")
        if centres.isEmpty():
            return reduce(DataFrame.union, found, choice.select("leaf", "form", "template").limit(0))
        found.append(choice.join(centres.where("full"), ["leaf", "template"]).select(
            "leaf", "form", "template"))
        none = centres.where("not full").select("leaf", F.col("template").alias("form"),
                                                F.lit(True).alias("failed"))
        left = left.join(found[-1], ["leaf", "form"], "left_anti").join(
            none, ["leaf", "form"], "left").select(
                "leaf", "form", "words", "n",
                (F.col("tried") | F.col("failed").isNotNull()).alias("tried"))


def recurring_lines(stored: DataFrame, id_col: str, text_col: str, similarity: float,
                    min_texts: int, folder: str) -> DataFrame:
    """(row, pos) of the lines of ``stored`` documents to drop."""
    # Only hashes and places are stored and joined, never texts or words; of most
    # lines only the place, as few leaves are busy.
    places = write_side_table(line_places(stored.select("row", F.col("doc")[text_col].alias("text"))),
                              f"{folder}/all")
    needed = F.when(F.col("copy"), min(LONG_TEXTS, min_texts)).otherwise(min_texts)
    busy = places.groupBy("leaf", "copy").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "needed", needed).where("n >= needed").drop("n")
    places = places.join(busy.hint("merge"), ["leaf", "copy"])
    lines = write_side_table(described_lines(places, stored, id_col, text_col), f"{folder}/lines")
    formed = lines.where("form is not null")
    shared = write_side_table(templates(line_forms(formed, stored, text_col), similarity,
                                        min_texts, folder), f"{folder}/templates")
    copies = lines.where("form is null").withColumn("template", F.lit(None).cast("long"))
    placed = write_side_table(formed.join(shared, ["leaf", "form"]).unionByName(copies),
                              f"{folder}/placed").withColumn("template", F.coalesce("template", "leaf"))
    recurring = (placed.groupBy("leaf", "template", "needed", "text_hash")
                 .agg(F.min(F.struct("id", "text_hash", "pos")).alias("first"))
                 .groupBy("leaf", "template", "needed")
                 .agg(F.count(F.lit(1)).alias("texts"), F.min("first").alias("first"))
                 .where("texts >= needed"))
    return (placed.join(recurring, ["leaf", "template", "needed"])
            .where(~F.struct("id", "text_hash", "pos").eqNullSafe(F.col("first")))
            .select("row", "pos"))


def without_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            similarity: float = SIMILARITY,
                            min_texts: int = MIN_TEXTS) -> DataFrame:
    """``docs`` with recurring lines taken out of the text, and a column
    ``lines_dropped`` (int, replaced if present) that counts them.

    The line of a recurring template that stays is that of the smallest id
    (null ids first), and in it the earliest. Blank lines stay; null and empty
    texts come back unchanged. Rows with equal ids and texts are treated
    alike."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "lines")
    stored, table = stored_rows(docs.drop("lines_dropped"), folder)
    drops = write_side_table(recurring_lines(stored, id_col, text_col, similarity, min_texts, folder),
                             f"{folder}/drops")
    text, positions = F.col("doc")[text_col], F.col("found")
    kept = F.array_join(F.filter(F.split(text, "\n"),
                                 lambda line, at: ~F.array_contains(positions, at)), "\n")
    result = with_own(stored, drops, "pos", "left").select(
        *(F.when(positions.isNull(), text).otherwise(kept).alias(name) if name == text_col
          else F.col("doc")[name].alias(name) for name in stored.schema["doc"].dataType.names),
        F.when(positions.isNull(), 0).otherwise(F.size(positions)).alias("lines_dropped"))
    spark.sql(f"DROP TABLE {table}")  # its files stay, for the result to read
    return result


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without boilerplate lines, and how many went."""
    return without_recurring_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "lines_dropped", "text")
