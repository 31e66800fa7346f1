"""Secret scan that links the parts of multipart credentials.

Some strings are secrets by themselves: assigned passwords and tokens, cloud access keys and long
hexadecimal strings. Others are too common to report alone: user and client names, short or
unnamed keys, host addresses. Such a weak part is reported only when a part that completes it
stands in the same scope, found by an interval join on the positions of the parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.staging import Stage
from vitrine.sources.tables import read_source

SCOPE = 200
QUOTED = r"""["']?\x20*[:=]\x20*["']?"""

# Repeated groups are possessive (++): others cost the matcher a stack frame a turn, too many in a long text.
# Kind, role in a credential, what a text must contain for the pattern to be tried, pattern.
ASSIGN = r"(?i)(password|passwd|secret|token|api_?key)" + QUOTED + "([A-Za-z0-9+/_.=-]+)"
BASE = (
    ("assign", "secret", "[:=]", ASSIGN),
    ("access", "identifier", "AKIA", "AKIA[A-Z0-9]{16,}"),
    ("hex", "secret", "", "[0-9a-f]{24,}"),
)
WEAK = (
    ("identifier", "identifier", "[:=]", r"(?i)\b(?:user(?:name)?|login|account|client_?id|key_?id)" + QUOTED + "[A-Za-z0-9._@-]{3,}"),
    ("key", "secret", "[:=]", r"(?i)\b(?:pass|pwd|private_?key|credential)" + QUOTED + "[A-Za-z0-9+/_.=-]{6,}"),
    ("endpoint", "endpoint", "[:=]", r"(?i)\b(?:(?:https?|ftp|jdbc:[a-z]+|postgres|mysql|mongodb|redis)://[^\s\"'<>]+|(?:host|endpoint|server)" + QUOTED + r"[a-z0-9-]++(?:\.[a-z0-9-]++)++)"),
)
KINDS = tuple(kind for kind, *_ in BASE + WEAK)
# Which role completes which: names and addresses need a secret, a secret needs either.
COMPLETES = (("identifier", "secret"), ("endpoint", "secret"), ("secret", "identifier"), ("secret", "endpoint"))


def _pieces(text: Column, needs: str, pattern: str) -> Column:
    """Matches of a pattern, each with the length of the text between it and the one before."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    return F.when(text.rlike(needs) & text.rlike(pattern) if needs else text.rlike(pattern), found)


def credential_parts(docs: DataFrame, stage: Stage) -> tuple[DataFrame, DataFrame]:
    """The numbered rows of ``docs`` and the parts in them: (row, kind, start, stop)."""
    text = F.coalesce("text", F.lit(""))
    found = [_pieces(text, needs, pattern).alias(kind) for kind, _, needs, pattern in BASE + WEAK]
    rows = stage.write(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", *found), "matches")
    parts = None
    for number, kind in enumerate(KINDS):
        own = (rows.where(F.col(kind).isNotNull()).select("row", F.posexplode(kind).alias("turn", "piece"))
               .select("row", F.lit(number).alias("kind"), "turn", "piece.gap", "piece.match"))
        parts = own if parts is None else parts.unionByName(own)
    upto = Window.partitionBy("row", "kind").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    length = F.coalesce(F.length("match"), F.lit(0))
    placed = parts.withColumn("stop", F.sum(F.col("gap") + length).over(upto)).where("match is not null")
    strong = (F.col("kind") != KINDS.index("assign")) | (F.length(F.regexp_extract("match", ASSIGN, 2)) >= 6)
    return rows.select("row", "doc_id"), stage.write(
        placed.where(strong).select("row", "kind", (F.col("stop") - F.length("match")).alias("start"), "stop"), "parts")


def linked_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak parts that have a completing part with at most ``scope`` characters between them.

    Parts meet in cells of ``scope`` characters: the start of a weak part with the ends of parts
    before it, its end with the starts of parts after it, so the length of a part doesn't matter.
    It is a semi-join, so a part is kept once however many complete it.
    """
    cell = lambda place, step=0: F.floor(F.col(place) / scope) + step
    meeting = lambda side, number: F.struct(F.lit(side).alias("side"), number.alias("cell"))
    roles = F.create_map(*[F.lit(x) for number, (_, role, *_) in enumerate(BASE + WEAK) for x in (number, role)])
    placed = parts.withColumn("role", roles[F.col("kind")])
    needs = F.create_map(*[F.lit(x) for role in ("identifier", "endpoint", "secret")
                           for x in (role, ",".join(b for a, b in COMPLETES if a == role))])
    weak = (placed.where(F.col("kind") >= len(BASE)).withColumn("need", F.explode(F.split(needs[F.col("role")], ",")))
            .withColumn("meet", F.explode(F.array(meeting("before", cell("start", -1)), meeting("before", cell("start")),
                                                  meeting("after", cell("stop")), meeting("after", cell("stop", 1))))))
    other = placed.select(F.col("row").alias("in_row"), F.col("role").alias("is"), F.col("start").alias("from"), F.col("stop").alias("to"),
                          F.explode(F.array(meeting("before", cell("stop")), meeting("after", cell("start")))).alias("at"))
    gap = F.when(F.col("meet.side") == "before", F.col("start") - F.col("to")).otherwise(F.col("from") - F.col("stop"))
    near = ((F.col("row") == F.col("in_row")) & (F.col("meet.side") == F.col("at.side")) & (F.col("meet.cell") == F.col("at.cell"))
            & (F.col("need") == F.col("is")) & gap.between(0, scope))
    return weak.join(other, near, "left_semi").select("row", "kind", "start", "stop").distinct()


def find_credentials(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Counts and spans of secrets for every row of ``docs``.

    ``spans`` lists kind:start:end in code points, end exclusive; ``base_sha256`` is over the
    kinds in ``BASE`` alone. Null and empty texts have no spans; every row gives one row, also
    where rows repeat or have no id.
    """
    rows, parts = credential_parts(docs, Stage(docs.sparkSession, "credentials"))
    kinds = F.array(*map(F.lit, KINDS))
    reported = parts.where(F.col("kind") < len(BASE)).unionByName(linked_parts(parts, scope))
    written = lambda found: F.array_join(F.transform(found, lambda x: F.concat_ws(":", F.element_at(kinds, x["kind"] + 1), x["start"], x["stop"])), ",")
    spans = reported.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "stop"))).alias("found"))
    found = F.coalesce("found", F.array().cast("array<struct<start:bigint,kind:int,stop:bigint>>"))
    base = F.filter(found, lambda x: x["kind"] < len(BASE))
    number_of = lambda kind: F.size(F.filter(found, lambda x: x["kind"] == kind)).cast("long")
    counts = [number_of(number).alias(f"n_{kind}") for number, (kind, *_) in enumerate(BASE)]
    return rows.join(spans, "row", "left").select("doc_id", *counts, F.sha2(F.encode(written(base), "UTF-8"), 256).alias("base_sha256"), written(found).alias("spans"))


def document_credentials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document."""
    return find_credentials(read_source(spark, source_dir, "documents", ["doc_id", "text"]))
