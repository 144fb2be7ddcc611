"""Personal data in texts: known formats, and identifiers of other formats found by their context.

Addresses and numbers of known formats are the seeds. The two words before each are a pattern. A pattern is
as good as the identifiers it leads to, and an identifier as good as the patterns that lead to it, so
both are scored in turn. What good patterns lead to is personal data too, whatever its format. All
steps are DataFrame operations.

Every expression takes time in proportion to the text: a match may start only where a run of its characters
starts, or where the match before it ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oenolab.llm.inputs import read_documents, stored

#: Kinds in order of precedence, and what each looks like. Groups repeat possessively: Java's matcher then
#: loops over them, where it would otherwise call itself for each turn and exhaust its stack on long runs.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Words that may be identifiers of any format: they hold a digit or an at sign.
IDENTIFIER = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"
#: One or two words at the end of a text.
LAST_WORDS = r"(?<![^\x20\x09-\x0D])((?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]++)?[^\x20\x09-\x0D]++)[\x20\x09-\x0D]*+\z"
#: What an identifier that only its context gives away must hold to be of a kind: a separator, or so many digits.
SHAPES = {"email": "@", "ip": r"[0-9][.:][0-9]", "card": r"^(?:[^0-9]*+[0-9]){12}", "phone": r"^(?:[^0-9]*+[0-9]){7}"}
BYTE_PARTS = r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(\.|$)){4}"

ROUNDS = 3
#: Different identifiers that a pattern leads to at least, and the score from which it is trusted.
SUPPORT, CONFIDENT = 5, 0.8


def _found(texts: DataFrame, pattern: str) -> DataFrame:
    """Leftmost matches that do not overlap: ``row``, ``value``, ``start`` and ``end`` in code points, and the words ``before``."""
    parts = F.arrays_zip(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("value"), F.split("text", pattern).alias("gap"))
    rows = texts.select("row", F.posexplode(parts).alias("n", "x")).where("x.value IS NOT NULL")
    before = F.lower(F.regexp_extract("x.gap", LAST_WORDS, 1))
    rows = rows.select("row", "n", "x.value", F.length("x.gap").alias("gap"), before.alias("before"))
    line = Window.partitionBy("row").orderBy("n")
    copies = F.count_if(F.col("n") == 0).over(line)  # of a repeated row, whose lengths add up
    end = (F.sum(F.col("gap") + F.length("value")).over(line) / copies).cast("bigint")
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("value")).distinct()


def _valid(kind: str) -> Column:
    digits = F.regexp_replace("value", "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": F.col("value").rlike(BYTE_PARTS),
        "card": F.length(digits).between(14, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(10, 15),
    }[kind]


def _marked(words: DataFrame, known: DataFrame) -> DataFrame:
    """``words`` with the ``kind`` of a known span that they overlap, if any.

    In the order of the words' ends and the spans' starts, a word overlaps one of the spans before it if the furthest
    of them reaches beyond the word's start. So a text with very many of both is gone through once.
    """
    spans = known.select("row", F.col("start").alias("at"), F.lit(1).alias("turn"), F.struct("end", "kind").alias("span"))
    events = words.withColumns({"at": F.col("end"), "turn": F.lit(0)}).unionByName(spans, allowMissingColumns=True)
    before = Window.partitionBy("row").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = events.withColumn("furthest", F.max("span").over(before)).where("turn = 0")
    return events.select(*words.columns, F.when(F.col("furthest.end") > F.col("start"), F.col("furthest.kind")).alias("kind"))


def _trusted_patterns(candidates: DataFrame) -> DataFrame:
    """Words ``before`` that lead to personal data, with the ``kind`` of most seeds after them.

    ``candidates`` has identifiers (``value``) after words, and the ``kind`` of those that are seeds.
    """
    edges = candidates.where("length(before) > 1").groupBy("before", "value").agg(F.min("kind").alias("kind"))
    edges = stored(edges, "pattern-graph")
    patterns = edges.groupBy("before").agg(F.count("*").alias("n"), F.mode("kind").alias("kind"), F.avg((F.col("kind").isNotNull()).cast("double")).alias("score"))
    patterns = patterns.where((F.col("n") >= SUPPORT) & F.col("kind").isNotNull())
    linked = stored(edges.withColumn("seed", F.col("kind").isNotNull()).select("before", "value", "seed").join(patterns.select("before"), "before", "left_semi"), "supported-patterns")
    scores = patterns.select("before", "score")
    for _ in range(ROUNDS):
        values = linked.join(scores, "before").groupBy("value").agg(F.greatest(F.max(F.col("seed").cast("double")), F.avg("score")).alias("value_score"))
        scores = stored(linked.join(values, "value").groupBy("before").agg(F.avg("value_score").alias("score")), "pattern-scores")
    return patterns.drop("score").join(scores.where(F.col("score") >= CONFIDENT), "before").select("before", "kind")


def find_identifiers(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: how much personal data of each kind its whole text holds, and where.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256`` and ``spans``.
    ``spans`` lists ``kind:start:end`` in order, in code points with the end exclusive; the digest covers
    the same list of spans with a known format alone, which the counts cover too. Spans found by context
    never overlap those. NULL and empty texts have none. Rows that agree in id and text get the same
    result. Other columns are ignored.
    """
    row = F.xxhash64("doc_id", "text")
    texts = docs.select(row.alias("row"), "text").where(F.col("text").rlike("[0-9@]"))
    seeds = [_found(texts, p).where(_valid(k)).select("row", F.lit(k).alias("kind"), F.lit(i).alias("rank"), "start", "end") for i, (k, p) in enumerate(KINDS.items())]
    base = stored(seeds[0].unionByName(seeds[1]).unionByName(seeds[2]).unionByName(seeds[3]), "known-identifiers")

    words = stored(_found(texts, IDENTIFIER).select("row", "value", "start", "end", "before"), "identifier-words")
    marked = stored(_marked(words, base), "marked-identifiers")
    unseen = marked.where("kind IS NULL").drop("kind").join(_trusted_patterns(marked), "before")
    shaped = F.lit(False)
    for kind, shape in SHAPES.items():
        shaped = shaped | ((F.col("kind") == kind) & F.col("value").rlike(shape))
    unseen = unseen.where(shaped)
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    every = base.withColumn("known", F.lit(True)).unionByName(
        unseen.select("row", "kind", rank.alias("rank"), "start", "end", F.lit(False).alias("known"))
    )

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    counts = [F.count_if((F.col("kind") == k) & F.col("known")).alias(f"n_{k}") for k in KINDS]
    spans = F.array_sort(F.collect_list(F.struct("start", "rank", "end", "kind", "known"))).alias("found")
    found = every.groupBy("row").agg(*counts, spans)
    none = F.coalesce("found", F.expr("array()").cast(found.schema["found"].dataType))
    return docs.select("doc_id", row.alias("row")).join(found, "row", "left").select(
        "doc_id",
        *(F.coalesce(f"n_{k}", F.lit(0).cast("long")).alias(f"n_{k}") for k in KINDS),
        F.sha2(listed(F.filter(none, lambda x: x["known"])), 256).alias("base_sha256"),
        listed(none).alias("spans"),
    )


def document_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document."""
    return find_identifiers(read_documents(spark, tables_dir))
