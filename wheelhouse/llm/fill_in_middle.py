"""Fill-in-the-middle texts: prefix and suffix first, the middle last.

A text is cut at two of its line ends.  Counting the lines gives the range to
draw from, and a pattern made for the row then takes exactly so many lines
into each part, so a single match cuts the text and puts the parts in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wheelhouse.llm.words import let
from wheelhouse.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A line with its end.  Possessive, so that no match ever steps back.
LINE = r"(?:[^\n]*+\n|[^\n]++)"
#: Percentage of texts to rearrange, and of those with the suffix first.
RATE, SUFFIX_FIRST = 100, 50
SEED = 7

PLAIN, PSM, SPM = "plain", "psm", "spm"


def draws(doc_id: Column, seed: int = SEED) -> Column:
    """Four numbers from 0 to 2**32 - 1 drawn from the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def arranged(text: Column, first: Column, second: Column, form: Column) -> Column:
    """``text`` with its lines up to ``first``, from there to ``second``, and after that put in the order of ``form``."""
    lines = lambda n: F.concat(F.lit(f"({LINE}{{"), n.cast("string"), F.lit("}+)"))
    pattern = F.concat(F.lit(r"(?s)\A"), lines(first), lines(second - first), F.lit("(.*+)"))
    order = F.when(form == PSM, f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    return F.regexp_replace(text, pattern, order)


def parts(output: Column, form: Column) -> Column:
    """Prefix, middle and suffix of a rearranged text."""
    cut = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return let(cut, lambda p: F.when(form == PSM, F.array(p[1], p[3], p[2])).otherwise(F.array(p[2], p[3], p[1])))


def restored(output: Column, form: Column) -> Column:
    """The text from which ``output`` was made."""
    return F.when(form == PLAIN, output).otherwise(F.array_join(parts(output, form), ""))


def fill_in_middle(docs: DataFrame, rate: int = RATE, suffix_first: int = SUFFIX_FIRST, seed: int = SEED) -> DataFrame:
    """One row per document: ``doc`` (its columns), n (lines), form and output.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``.  Plain texts stay as they are: those not drawn, and
    any that are empty or hold one of the marks.  A null text counts as empty.
    Any part may be empty.  Draws depend on doc_id alone, so repeated rows
    come out equal; rows without an id all draw alike.  Very long texts are cut
    like others.  An empty table gives no rows.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"), draws(F.col("doc_id"), seed).alias("h"))
    rows = rows.withColumn("n", F.regexp_count(text, F.lit(LINE)).cast("long"))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    h, n = F.col("h"), F.col("n")
    form = (
        F.when((text == "") | marked | (h[2] % 100 >= rate), PLAIN).when(h[3] % 100 < suffix_first, SPM).otherwise(PSM)
    )
    one, other = h[0] % (n + 1), h[1] % (n + 1)
    rows = rows.withColumn("form", form).withColumn("first", F.least(one, other)).withColumn("second", F.greatest(one, other))
    output = F.when(F.col("form") == PLAIN, text).otherwise(arranged(text, F.col("first"), F.col("second"), F.col("form")))
    return rows.select("doc", "n", "form", output.alias("output"))


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Form and checksums of every stored document as a fill-in-the-middle text."""
    docs = fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    form, output = F.col("form"), F.col("output")
    cut = docs.withColumn("parts", F.when(form != PLAIN, parts(output, form)))
    checksum = lambda text: F.sha2(text.cast("binary"), 256)
    return cut.select(
        "doc.doc_id",
        "n",
        "form",
        F.char_length(F.col("parts")[0]).cast("long").alias("prefix_chars"),
        F.char_length(F.col("parts")[1]).cast("long").alias("middle_chars"),
        checksum(output).alias("output_sha256"),
        checksum(restored(output, form)).alias("restored_sha256"),
    )
