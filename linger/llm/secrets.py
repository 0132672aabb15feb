"""Finds credentials in texts, and links the parts of credentials that lie apart.

Some strings are a credential on their own: an assigned secret, an access key id, a
long hex string. Others are weak evidence alone, such as a long random-looking
string, a login name or an address. They are reported only where the parts that
complete them stand within the same stretch of text. Only Spark's own functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts of one credential have at most this many characters between them.
SCOPE_CHARS = 300
# Kinds in the order in which spans that start together are listed: pattern, group
# whose length counts, least length.
STRONG = {
    "assign": (r"""((?:(?i)password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
WEAK = {
    # A random-looking string of the usual length of a secret key, not all hex.
    "key": (r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]{0,39}[A-Z])(?=[A-Za-z+/]{0,39}[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40),
    "login": (r"""\b(?i:user(?:name)?|login|client_id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""", 1, 3),
    "endpoint": (r"\b[a-z][a-z0-9+]{1,15}://[^\s\"'<>]+", 0, 8),
}
KINDS = STRONG | WEAK
# What each part says about a credential: who, with what, where.
IDENTIFIERS, SECRETS = ("access", "login"), ("assign", "hex", "key")


def _pieces(text: Column, kind: str) -> Column:
    """For each match of a kind: its number, the characters since the last one, its length, and if it counts."""
    pattern, group, least = KINDS[kind]
    # Between the matches lie the parts that splitting by the same pattern gives.
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    value = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length) if group else whole
    pieces = F.transform(
        F.arrays_zip(whole.alias("whole"), value.alias("value"), F.slice(gaps, 1, F.size(whole)).alias("gap")),
        lambda m, i: F.struct(
            F.lit(kind).alias("kind"), F.lit(list(KINDS).index(kind)).alias("rank"), i.alias("i"),
            m["gap"].alias("gap"), m["whole"].alias("size"), (m["value"] >= least).alias("counts"),
        ),
    )
    return F.when(text.rlike(pattern), pieces)


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id and spans, an array of (start, rank, kind, end, strong).

    Positions count characters, the end is exclusive, and spans come by start, then
    by kind. Matches of one kind do not overlap; a match whose value is too short
    is left out, but the search goes on behind it. A weak key needs an identifier
    in its scope, a weak login a secret, and an endpoint both. A null or empty text
    has no spans. Rows that share an id stay separate rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = F.flatten(F.array_compact(F.array(*(_pieces(text, kind) for kind in KINDS))))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"), found.alias("found"))
    pieces = rows.repartition("row").select("row", "doc_id", F.explode_outer("found").alias("p")).select("row", "doc_id", "p.*")
    so_far = Window.partitionBy("row", "kind").orderBy("i")
    placed = pieces.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far)).withColumn("start", F.col("end") - F.col("size"))
    # The last end of the parts that start earlier, and the first start of those that start later.
    earlier, later = (Window.partitionBy("row").orderBy(start).rangeBetween(Window.unboundedPreceding, 0) for start in ("start", F.desc("start")))

    def near(kinds: tuple[str, ...]) -> Column:
        part = F.col("counts") & F.col("kind").isin(*kinds)
        behind = F.max(F.when(part, F.col("end"))).over(earlier) >= F.col("start") - SCOPE_CHARS
        ahead = F.min(F.when(part, F.col("start"))).over(later) <= F.col("end") + SCOPE_CHARS
        return F.coalesce(behind, F.lit(False)) | F.coalesce(ahead, F.lit(False))

    linked = placed.withColumns({"identifier": near(IDENTIFIERS), "secret": near(SECRETS)})
    complete = (
        F.when(F.col("kind") == "key", F.col("identifier"))
        .when(F.col("kind") == "login", F.col("secret"))
        .when(F.col("kind") == "endpoint", F.col("identifier") & F.col("secret"))
        .otherwise(True)
    )
    span = F.when(F.col("counts") & complete, F.struct("start", "rank", "kind", "end", F.col("kind").isin(*STRONG).alias("strong")))
    return linked.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(span)).alias("spans")).drop("row")


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
