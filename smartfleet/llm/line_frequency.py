"""Quality rules for documents, among them how many documents of a host share their lines.

Menus, notices and other boilerplate stand as the same line in many documents of one host.
Lines are compared by hash, in lower case, with runs of digits as one zero and runs of white
space as one space. For each host and line the different texts that hold it are counted; a
text that is copied whole counts once, so copies don't turn their own lines into boilerplate.
Lines above the limit are taken away, and a document is rejected when too little is left.

Every text is parsed once, into word counts and two numbers for each line. Counting lines
and removing them read only those. All of it is Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet.llm.tables import join_side, read_documents
from smartfleet.storage import checkpoint

#: Share of a host's different texts from which a line that they hold is boilerplate.
LINE_SHARE = 0.02
#: The number of texts that this takes at least, which spares small hosts.
LINE_TEXTS = 10
#: Share of a document's words that its other lines must keep.
WORDS_LEFT = 0.3

SHORTEST = 20
REPEAT_PERCENT = 30
SPAN = 8  # a power of two

_BLANK = r"\\x20\\x09-\\x0D"
_LINES = (r"split(regexp_replace(regexp_replace(lower(text), '[0-9]+', '0'),"
          r" '[\\x20\\x09\\x0B-\\x0D]{2,}|[\\x09\\x0B-\\x0D]', ' '), '\n')")


def _let(name: str, value: str, result: str) -> str:
    """SQL for ``result``, where ``name`` is ``value``, computed once."""
    return f"transform(array({value}), {name} -> {result})[0]"


#: Of the hashes of all spans of words: the words in spans that occur at least twice. Equal
#: spans are neighbours once sorted; of each repeated span, in the order of the text, those
#: words count that the one before it doesn't cover.
_REPEATED = _let(
    "s", "array_sort(transform(spans, (v, i) -> struct(v, i)))",
    f"""aggregate(
        array_sort(transform(
            filter(s, (e, i) -> coalesce(e.v = get(s, i - 1).v, false)
                             or coalesce(e.v = get(s, i + 1).v, false)),
            e -> e.i)),
        struct(-{SPAN} as last, 0L as words),
        (a, i) -> struct(i as last, a.words + least({SPAN}, i - a.last) as words),
        a -> a.words)""")


def span_hashes(words: str) -> Column:
    """A hash of each span of ``SPAN`` neighbouring words in an array column.

    It comes from those of the span's halves, so each word is hashed once.
    """
    spans, length = f"transform({words}, x -> xxhash64(x))", 1
    while length < SPAN:
        spans = _let("h", spans, f"""zip_with(slice(h, 1, size(h) - {length}),
            slice(h, {length + 1}, size(h)), (a, b) -> xxhash64(a, b))""")
        length *= 2
    return F.expr(f"if(size({words}) > {SPAN}, {spans}, array())")


def text_measures(docs: DataFrame, *keep: str | Column) -> DataFrame:
    """``keep`` and, for each row's ``text``, counts of its words, signs and repeated parts.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier one), ``n_repeat_words`` (words in
    spans of ``SPAN`` words found twice or more in the text), ``text_hash``, and, for each
    normalised line, its hash and number of words in ``line_hashes`` and ``line_words``. A
    null text counts as an empty one.
    """
    filled = docs.select(*keep, F.coalesce("text", F.lit("")).alias("text"))
    lines = f"filter(split(text, '\n'), l -> l rlike '[^{_BLANK}]')"
    normal = "filter(transform(l, x -> trim(x)), x -> x != '')"
    return (filled
            .withColumn("words", F.expr(f"array_remove(split(text, '[{_BLANK}]+'), '')"))
            .withColumn("spans", span_hashes("words"))
            .withColumn("lines", F.expr(_let("l", _LINES, _let("l", normal, """struct(
                transform(l, x -> xxhash64(x)) as hashes,
                transform(l, x -> size(split(x, ' '))) as words)"""))))
            .select(*[c for c in filled.columns if c != "text"],
                    F.size("words").cast("long").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                    F.expr(_let("l", lines, "size(l) - size(array_distinct(l))"))
                    .cast("long").alias("n_dup_lines"),
                    F.expr(f"if(size(array_distinct(spans)) = size(spans), 0L, {_REPEATED})")
                    .alias("n_repeat_words"),
                    F.xxhash64("text").alias("text_hash"),
                    F.col("lines.hashes").alias("line_hashes"),
                    F.col("lines.words").alias("line_words")))


def frequent_lines(measured: DataFrame, share: float = LINE_SHARE,
                   texts: int = LINE_TEXTS) -> DataFrame:
    """``host, line``: hashes of lines in at least ``share`` of a host's different texts.

    ``measured`` needs ``host``, ``text_hash`` and ``line_hashes``. Rows of one host without
    a name (null) are a host of their own.
    """
    once = measured.groupBy("host", "text_hash").agg(F.first("line_hashes").alias("lines"))
    sizes = once.groupBy("host").agg(F.count("*").alias("host_texts"))
    counts = (once.select("host", F.explode(F.array_distinct("lines")).alias("line"))
              .groupBy("host", "line").agg(F.count("*").alias("texts"))
              .where(F.col("texts") >= texts))
    return (counts.join(sizes.withColumnRenamed("host", "of"), F.col("host").eqNullSafe(F.col("of")))
            .where(F.col("texts") >= share * F.col("host_texts")).select("host", "line"))


def quality_rules(docs: DataFrame, host: str = "source", share: float = LINE_SHARE,
                  texts: int = LINE_TEXTS, words_left: float = WORDS_LEFT) -> DataFrame:
    """Every row's measures, whether it fails the base rules, and whether it is kept.

    ``docs`` needs ``doc_id``, ``text`` and the column that ``host`` names; other columns are
    ignored. Returns ``doc_id``, the counts of ``text_measures``, ``base_failed`` (fewer than
    20 words, or over 30 % of them in repeated spans), ``kept``, and ``boilerplate_words``,
    the words in lines that too many of the host's texts share. A document that passes the
    base rules is rejected if less than ``words_left`` of its words stand in other lines.
    Null and empty texts fail the base rules. Repeated rows are judged alike, each by itself.
    """
    measured = checkpoint(text_measures(docs, "doc_id", F.col(host).alias("host")))
    frequent = join_side(checkpoint(frequent_lines(measured, share, texts)
                                    .withColumnRenamed("host", "of")))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    lines = (measured.withColumn("row", F.monotonically_increasing_id())
             .select("row", "host", *counts,
                     F.explode_outer(F.arrays_zip("line_hashes", "line_words")).alias("at")))
    found = (lines.join(frequent, (F.col("at.line_hashes") == F.col("line"))
                        & F.col("host").eqNullSafe(F.col("of")), "left")
             .groupBy("row", *counts)
             .agg(F.coalesce(F.sum(F.when(F.col("line").isNotNull(), F.col("at.line_words"))),
                             F.lit(0)).cast("long").alias("boilerplate_words")))
    failed = ((F.col("n_words") < SHORTEST)
              | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words")))
    depleted = F.col("n_words") - F.col("boilerplate_words") < words_left * F.col("n_words")
    return found.select(*counts, failed.alias("base_failed"), (~failed & ~depleted).alias("kept"),
                        "boilerplate_words")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules' counts and verdict for every row of ``documents``."""
    return quality_rules(read_documents(spark, folder))
