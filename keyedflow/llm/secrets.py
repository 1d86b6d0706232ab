"""Finding credentials in text with patterns and sliding-window entropy.

Everything is a column expression over one document's text: a scan neither
shuffles nor leaves the JVM. Positions count code points from 0, ends exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.columns import bind, cut_out, greatest_before, read_documents, sums_before

ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""" r"([A-Za-z0-9+/_.=-]+)")
#: Runs long enough to count; a shorter run can't hold a longer match.
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_RUN = r"[0-9a-f]{16,}"
MIN_ASSIGNED = 12

#: Span kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "entropy")

#: Strings that are scanned for entropy: long unbroken runs that mix letters and digits.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Per character class: its alphabet and the entropy, in bits, that a window must reach.
CLASSES = {
    "hex": ("0123456789abcdef", 3.0),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 3.8),
}
#: High-entropy strings that are no secrets: UUIDs, paths and slugs of plain words, alphabets, documentation examples.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    # Possessive, since a repeated group that may backtrack fills the stack on long texts.
    r"^/?(?:[A-Za-z]+[0-9]{0,4}[/_=-]+)++[A-Za-z]*[0-9]{0,4}$",
    r"(?i)abcdefghij|0123456789|qwertyuiop",
    r"(?i)example|placeholder|x{8}",
)

SPAN = "struct<start:long,rank:int,end:long>"


def _matches(text: Column, pattern: str, kind: str, measured_group: int = 0, min_length: int = 0) -> Column:
    """Spans of a pattern's leftmost non-overlapping matches whose measured group is long enough."""
    rank = KINDS.index(kind)

    def located(found: Column) -> Column:
        befores = F.transform(F.split(text, pattern, -1), lambda p: F.length(p).cast("long"))
        lengths = F.transform(found, lambda m: F.length(m).cast("long"))
        steps = F.zip_with(befores, lengths, lambda b, n: F.struct(b.alias("gap"), F.coalesce(n, F.lit(0)).alias("n")))
        return bind(steps, lambda st: F.zip_with(
            sums_before(F.transform(st, lambda s: s["gap"] + s["n"])), st,
            lambda start, s: F.struct(
                (start + s["gap"]).alias("start"), F.lit(rank).alias("rank"), (start + s["gap"] + s["n"]).alias("end")),
        ))

    spans = bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)
    if min_length:
        sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(measured_group)), F.length)
        spans = F.zip_with(spans, sizes, lambda s, n: F.when(n >= min_length, s))
        spans = F.filter(spans, lambda s: s.isNotNull())
    else:
        spans = F.filter(spans, lambda s: s["end"] > s["start"])
    return F.when(text.rlike(pattern), spans.cast(f"array<{SPAN}>")).otherwise(F.array().cast(f"array<{SPAN}>"))


def window_entropy(value: Column, alphabet: str, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of a string.

    The window slides by one character: one count goes up, one goes down, and the sum
    of n*log2(n) over the counts follows from those two changes. Characters outside
    the alphabet share one count. Strings shorter than the window give 0.
    """
    weight = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])

    def grown(n: Column) -> Column:
        return F.get(weight, n + 1) - F.get(weight, n)

    def slide(codes: Column) -> Column:
        def change(entering: Column, i: Column) -> Column:
            leaving = F.get(codes, i - window)

            def within(before: Column) -> Column:
                def count(code: Column) -> Column:
                    return F.size(before) - F.size(F.array_remove(before, code))

                return F.when(i < window, grown(count(entering))).when(entering == leaving, 0.0).otherwise(
                    grown(count(entering)) - grown(count(leaving) - 1))

            return bind(F.slice(codes, F.greatest(F.lit(1), i - window + 1), F.least(i, F.lit(window))), within)

        start = F.struct(F.lit(0).alias("n"), F.lit(0.0).alias("total"), F.lit(math.inf).alias("least"))
        # The entropy is highest where the sum is least; only full windows count.
        return F.lit(math.log2(window)) - F.aggregate(F.transform(codes, change), start, lambda state, by: F.struct(
            (state["n"] + 1).alias("n"), (state["total"] + by).alias("total"),
            F.when(state["n"] >= window - 1, F.least(state["least"], state["total"] + by)).otherwise(state["least"]).alias("least")))["least"] / window

    codes = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.instr(F.lit(alphabet), c))
    return F.when(F.length(value) >= window, bind(codes, slide)).otherwise(F.lit(0.0))


def _entropy_spans(text: Column) -> Column:
    """Spans of candidate strings with a window of high entropy for their class, unless allow-listed."""

    def secret(value: Column) -> Column:
        hex_alphabet, hex_bits = CLASSES["hex"]
        other_alphabet, other_bits = CLASSES["base64"]
        return bind(value, lambda v: ~F.coalesce(*[F.when(v.rlike(p), True) for p in ALLOWED], F.lit(False)) & F.when(
            F.lower(v).rlike("^[0-9a-f]+$"), window_entropy(F.lower(v), hex_alphabet) >= hex_bits,
        ).otherwise(window_entropy(v, other_alphabet) >= other_bits))

    judged = F.zip_with(
        _matches(text, CANDIDATE, "entropy"), F.transform(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), secret),
        lambda s, is_secret: F.when(is_secret, s))
    return F.filter(judged, lambda s: s.isNotNull())


def _merged(spans: Column, touching: bool = False) -> Column:
    """Sorted spans with overlapping ones made one, and those that only touch as well if asked for."""

    def merge(found: Column) -> Column:
        reached = greatest_before(F.transform(found, lambda s: s["end"]))
        first = F.filter(
            F.zip_with(found, reached, lambda s, r: F.struct(s["start"].alias("start"), r.alias("before"))),
            lambda s: (s["start"] > s["before"]) if touching else (s["start"] >= s["before"]))
        last = F.array_max(F.transform(found, lambda s: s["end"]))
        return bind(first, lambda f: F.zip_with(
            f, F.concat(F.transform(F.slice(f, F.lit(2), F.size(f)), lambda s: s["before"]), F.array(last)),
            lambda s, end: F.struct(s["start"].alias("start"), end.alias("end"))))

    return bind(spans, lambda found: F.when(F.size(found) > 0, merge(found)).otherwise(F.array().cast("array<struct<start:long,end:long>>")))


def _gaps(merged: Column, length: Column) -> Column:
    """What lies before, between and behind spans, as spans."""
    zero = F.array(F.lit(0).cast("long"))
    return F.zip_with(
        F.concat(zero, F.transform(merged, lambda m: m["end"])), F.concat(F.transform(merged, lambda m: m["start"]), F.array(length.cast("long"))),
        lambda a, b: F.struct(a.alias("start"), b.alias("end")))


def _blanked(text: Column, spans: Column) -> Column:
    """The text behind one more space, with spaces in place of every span; empty if there are no spans."""

    def blank(merged: Column) -> Column:
        spaces = F.transform(merged, lambda m: F.repeat(F.lit(" "), (m["end"] - m["start"]).cast("int")))
        return F.concat(F.lit(" "), F.array_join(F.zip_with(
            cut_out(text, _gaps(merged, F.length(text))), spaces, lambda piece, gap: F.concat(piece, F.coalesce(gap, F.lit("")))), ""))

    return F.when(F.size(spans) > 0, bind(_merged(spans), blank)).otherwise(F.lit(""))


def _with_uncovered(spans: Column, more: Column) -> Column:
    """Sorted spans together with those of ``more`` that they don't cover from end to end."""

    def rows(found: Column, is_more: bool) -> Column:
        return F.transform(found, lambda s: F.struct(
            s["start"].alias("start"), F.lit(is_more).alias("more"), s["end"].alias("end"), (s["rank"] if is_more else F.lit(-1)).alias("rank")))

    def uncovered(together: Column) -> Column:
        # What the spans cover is in pieces apart from each other, so the last one to start reaches furthest.
        reached = greatest_before(F.transform(together, lambda s: F.when(s["more"], F.lit(-1).cast("long")).otherwise(s["end"])))
        left = F.filter(F.zip_with(together, reached, lambda s, r: F.when(s["more"] & (r < s["end"]), s)), lambda s: s.isNotNull())
        return F.transform(left, lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end")))

    together = F.array_sort(F.concat(rows(_merged(spans, touching=True), False), rows(more, True)))
    return F.when(F.size(more) > 0, F.array_sort(F.concat(spans, bind(together, uncovered)))).otherwise(spans)


def with_secret_spans(docs: DataFrame, text_col: str = "text", out_col: str = "secret_spans") -> DataFrame:
    """Adds all secrets of each text as an array of (start, rank of the kind in KINDS, end), sorted.

    Null and empty texts give an empty array. Strings found by entropy are left out where patterns already
    cover all of them. What patterns leave of a string is also judged by itself, as an example key or a row
    of digits doesn't make the secret joined to it harmless. Other columns pass through.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    based = docs.withColumn(out_col, F.array_sort(F.concat(
        _matches(text, ASSIGNMENT, "assign", 2, MIN_ASSIGNED), _matches(text, ACCESS_KEY, "access"), _matches(text, HEX_RUN, "hex"))))
    # The length is a column of its own, as it would be counted anew for every span otherwise.
    patterns, after = F.col(out_col), F.col("__after")
    # One scan reads the text and, behind it, what the patterns leave of it.
    scanned = (
        based.withColumn("__after", (F.length(text) + 1).cast("long")).withColumn("__scanned", F.concat(text, _blanked(text, patterns)))
        .withColumn("__found", _entropy_spans(F.col("__scanned"))))
    whole = F.filter("__found", lambda s: s["start"] < after)
    rest = F.transform(F.filter("__found", lambda s: s["start"] >= after), lambda s: F.struct(
        (s["start"] - after).alias("start"), s["rank"].alias("rank"), (s["end"] - after).alias("end")))
    return scanned.withColumn(out_col, _with_uncovered(patterns, whole)).withColumn(out_col, _with_uncovered(F.col(out_col), rest)) \
        .drop("__scanned", "__found", "__after")


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced by a mark; overlapping spans share one."""

    pieces = bind(_merged(spans), lambda merged: cut_out(text, _gaps(merged, F.length(text))))
    return F.when(F.size(spans) > 0, F.array_join(pieces, mark)).otherwise(text)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Documents with their secrets replaced; a changed text gets a new ``n_chars``. All rows stay."""
    found = with_secret_spans(docs, out_col="__spans")
    hit = F.size("__spans") > 0
    safe = found.withColumn("text", F.when(hit, redacted(F.col("text"), F.col("__spans"))).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        safe = safe.withColumn("n_chars", F.when(hit, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return safe.select(*docs.columns)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the pattern spans and all spans."""
    spans = F.col("secret_spans")
    found = with_secret_spans(read_documents(spark, data_dir).select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["rank"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), count("entropy"),
        F.sha2(span_text(F.filter(spans, lambda s: s["rank"] < KINDS.index("entropy"))), 256).alias("base_sha256"),
        span_text(spans).alias("spans"))
