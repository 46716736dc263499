"""Secrets in text: known forms, and strings too random to be words.

Passwords and tokens given by name, access keys and long hexadecimal strings are
found by their form.  Other long strings pass a battery of randomness tests for the
encoding their characters suggest: a chi-squared test of how evenly the alphabet is
used, a runs test, and a test of serial correlation.  A long string of ordinary
text repeats its common letters, the more clearly the longer it is.  The chi-squared
statistic therefore also gives the probability that ordinary text of that length looks
as even, and the Benjamini-Hochberg rule on these keeps the share of
false finds among all finds at one percent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_engine.llm.arrays import let
from ratings_engine.llm.stored import free_name, stored

#: Kind, pattern, and the least length of the given group.
FORMS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
]
RANDOM = "random"
#: Strings that the randomness tests look at.
CANDIDATE = "[A-Za-z0-9+/_-]{20,}"
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
#: Encodings from the narrowest alphabet to the widest.
ENCODINGS = [DIGITS, DIGITS + "abcdef", DIGITS + "ABCDEF", LOWER, UPPER, UPPER + "234567", DIGITS + LOWER, UPPER + LOWER + DIGITS + "+/_-"]
#: Probability that two letters of ordinary text are equal.
COINCIDENCE = 0.066
#: Share of false finds among the strings found by the tests.
FALSE_SHARE = 0.01
#: A string that truly random text would match this rarely is not random.
LEAST_RANDOM = 0.001
REDACTED = "[removed]"
#: Every text with a secret matches this; most others do not.
SUSPICIOUS = "(?i:password|passwd|secret|token|api_?key)|" + CANDIDATE


def upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z``, to about 0.0002."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.070566 * z * z * z, F.lit(700.0))))


def running_sums(values: Column) -> Column:
    """Sum of each value of an array and all before it.

    An array can only grow by being copied, so long ones are summed in parts of 256
    values, each of which then starts from the sum of the parts before.
    """

    def sums(part: Column) -> Column:
        start = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("out"))

        def add(state: Column, value: Column) -> Column:
            total = state["sum"] + value
            return F.struct(total.alias("sum"), F.array_append(state["out"], total).alias("out"))

        return F.aggregate(part, start, add, lambda state: state["out"])

    parts = F.transform(F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(256)), lambda i: sums(F.slice(values, i, 256)))

    def joined(own: Column) -> Column:
        before = sums(F.transform(own, lambda part: F.coalesce(F.element_at(part, -1), F.lit(0))))
        return let(before, lambda b: F.flatten(F.transform(own, lambda part, i: F.transform(part, lambda v: v + F.when(i > 0, F.get(b, i - 1)).otherwise(0)))))

    return let(parts, joined)


def places(text: Column, pattern: str, group: int = 0) -> Column:
    """Every leftmost match of a pattern: text of a group, start and end in code points."""

    def spans(gaps: Column, found: Column, groups: Column) -> Column:
        ends = running_sums(F.transform(found, lambda match, i: F.length(F.get(gaps, i)) + F.length(match)))
        located = F.zip_with(found, ends, lambda match, end: F.struct((end - F.length(match)).alias("start"), end.alias("end")))
        return F.zip_with(groups, located, lambda part, at: F.struct(part.alias("part"), at["start"].alias("start"), at["end"].alias("end")))

    whole, parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    every = let(F.split(text, pattern), lambda gaps: let(whole, lambda found: let(parts, lambda groups: spans(gaps, found, groups))))
    return F.when(text.rlike(pattern), every).otherwise(F.array().cast("array<struct<part: string, start: int, end: int>>"))


def span(kind: str, match: Column) -> Column:
    """A span that sorts by start, then by kind in the order of ``FORMS``, random strings last."""
    rank = [*(form[0] for form in FORMS), RANDOM].index(kind)
    return F.struct(match["start"].alias("start"), F.lit(rank).alias("rank"), match["end"].alias("end"), F.lit(kind).alias("kind"))


def known_forms(text: Column) -> Column:
    """Sorted spans of the known forms."""

    def spans(kind: str, pattern: str, group: int, least: int) -> Column:
        long_enough = F.filter(places(text, pattern, group), lambda m: F.length(m["part"]) >= least)
        return F.transform(long_enough, lambda m: span(kind, m))

    return F.sort_array(F.concat(*(spans(*form) for form in FORMS)))


def _tested(strings: DataFrame) -> DataFrame:
    """Add ``looks_random`` (all tests agree) and ``by_chance`` (ordinary text looks as even) to rows with a ``part``."""
    alphabet = F.lit(ENCODINGS[-1])
    for letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(F.length(F.translate("part", letters, "")) == 0, F.lit(letters)).otherwise(alphabet)
    rows = strings.withColumn("alphabet", alphabet).withColumn("k", F.length("alphabet").cast("double"))
    rows = rows.withColumn("values", F.transform(F.split("part", ""), lambda c: F.instr(F.col("alphabet"), c).cast("double")))
    rows = rows.withColumn("values", F.filter("values", lambda v: v > 0)).withColumn("n", F.size("values").cast("double"))
    total = lambda array, value: F.aggregate(array, F.lit(0.0), lambda sum_, x: sum_ + value(x))
    equal = lambda v: F.pow(F.size(F.filter("values", lambda x: x == v)).cast("double"), F.lit(2.0))
    rows = rows.withColumn("chi", F.col("k") / F.col("n") * total(F.array_distinct("values"), equal) - F.col("n"))

    df, middle = F.col("k") - 1, (F.col("k") + 1) / 2
    uneven = (F.col("chi") - df) / F.sqrt(2 * df * (1 - 1 / F.col("n")))
    high = F.size(F.filter("values", lambda v: v > middle)).cast("double")
    low = F.col("n") - high
    turns = F.size(F.filter("values", lambda v, i: (i > 0) & ((v > middle) != (F.get("values", i - 1) > middle)))) + 1.0
    usual = 2 * high * low / F.col("n")
    runs = F.when(usual > 1, F.abs(turns - usual - 1) / F.sqrt(usual * (usual - 1) / (F.col("n") - 1))).otherwise(F.sqrt("n"))
    mean = total(F.col("values"), lambda v: v) / F.col("n")
    rows = rows.withColumn("off", let(mean, lambda m: F.transform("values", lambda v: v - m)))
    products = F.transform("off", lambda v, i: v * F.coalesce(F.get("off", i + 1), F.lit(0.0)))
    spread = total(F.col("off"), lambda v: v * v)
    serial = F.when(spread > 0, F.abs(total(products, lambda v: v)) / spread * F.sqrt("n")).otherwise(F.sqrt("n"))

    # Fisher's method: minus twice the sum of three log probabilities is chi-squared with six degrees of freedom.
    half = -(F.log(upper_tail(uneven)) + F.log(F.least(2 * upper_tail(runs), F.lit(1.0))) + F.log(F.least(2 * upper_tail(serial), F.lit(1.0))))
    random = F.exp(-half) * (1 + half + half * half / 2)
    excess = F.col("n") * (F.col("k") * COINCIDENCE - 1)
    ordinary = (df + excess - F.col("chi")) / F.sqrt(2 * df + 4 * F.greatest(excess, F.lit(0.0)))
    encoded = ~F.col("alphabet").isin(DIGITS, LOWER, UPPER)
    rows = rows.withColumn("looks_random", encoded & (random >= LEAST_RANDOM)).withColumn("by_chance", upper_tail(ordinary))
    return rows.drop("alphabet", "k", "values", "n", "chi", "off")


def _cutoff(tested: DataFrame) -> float:
    """Largest ``by_chance`` that the Benjamini-Hochberg rule accepts, from counts by tenths of a power of ten."""
    steps = F.ceil(10 * F.log10(F.greatest("by_chance", F.lit(1e-30))))
    counts = sorted((r.step, r["count"]) for r in tested.groupBy(steps.alias("step")).count().collect())
    total, seen, best = sum(n for _, n in counts), 0, 0.0
    for step, n in counts:
        seen += n
        if 10 ** (step / 10) <= FALSE_SHARE * seen / total:
            best = 10 ** (step / 10)
    return best


def text_key(text: Column) -> Column:
    """A digest of texts that may hold secrets, null for all others."""
    return F.when(text.rlike(SUSPICIOUS), F.md5(text.cast("binary")))


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(text_key, base, spans)`` for every distinct text with a secret: known forms, and all secrets.

    Spans have a start and an end (exclusive) in code points, and a kind; strings found by
    the tests have the kind ``random`` and never overlap a known form.  Null and
    empty texts have none.  Only the text column is read.
    """
    rows = docs.select(text_key(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text")).where("text_key is not null")
    rows = rows.select("text_key", known_forms(F.col("text")).alias("base"), places(F.col("text"), CANDIDATE).alias("long"))
    rows = stored(rows.groupBy("text_key").agg(F.first("base").alias("base"), F.first("long").alias("long")), "secret_spans")
    # Most long strings that are no news are whole known forms: drop those before comparing spans one by one.
    place = lambda m: F.concat_ws(":", m["start"], m["end"])
    unknown = F.array_except(F.transform("long", place), F.transform("base", place))
    rows = rows.withColumn("long", let(unknown, lambda u: F.when(F.size(u) > 0, F.filter("long", lambda m: F.array_contains(u, place(m)))).otherwise(F.slice("long", 1, 0))))
    apart = F.filter("long", lambda m: ~F.exists("base", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))
    strings = rows.select("text_key", F.explode(apart).alias("m")).select("text_key", "m.*")
    tested = stored(_tested(strings), "random_strings")
    chosen = tested.where(F.col("looks_random") & (F.col("by_chance") <= _cutoff(tested)))
    match = {name: F.col(name) for name in ("start", "end")}
    more = chosen.groupBy("text_key").agg(F.collect_list(span(RANDOM, match)).alias("more"))
    spans = F.sort_array(F.concat("base", F.coalesce("more", F.array().cast(rows.schema["base"].dataType))))
    return rows.join(more, "text_key", "left").select("text_key", "base", spans.alias("spans")).where("size(spans) > 0")


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``[removed]``; all else stays as it is."""
    key, spans = free_name(docs, "text_key"), free_name(docs, "spans")
    keyed = docs.withColumn(key, text_key(F.col(text_col)))
    found = find_secrets(docs, text_col).select(F.col("text_key").alias(key), F.col("spans").alias(spans))

    def cut(state: Column, s: Column) -> Column:
        before = F.substring(F.col(text_col), state["end"] + 1, F.greatest(s["start"] - state["end"], F.lit(0)))
        fresh = F.when(s["start"] >= state["end"], F.concat(before, F.lit(REDACTED))).otherwise("")
        return F.struct(F.greatest(state["end"], s["end"]).alias("end"), F.concat(state["out"], fresh).alias("out"))

    rest = lambda state: F.concat(state["out"], F.substring(F.col(text_col), state["end"] + 1, F.length(text_col)))
    clean = F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit("").alias("out")), cut, rest)
    changed = keyed.where(F.col(key).isNotNull()).join(found, key, "left")
    changed = changed.withColumn(text_col, F.coalesce(clean, F.col(text_col))).select(*docs.columns)
    return keyed.where(F.col(key).isNull()).select(*docs.columns).unionByName(changed)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each known form every document holds, and where all secrets stand."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    keyed = docs.select("doc_id", text_key(F.col("text")).alias("text_key"))
    found = find_secrets(docs)
    # Texts without anything suspicious have no key; joined, they would all meet in one task.
    clean = keyed.where("text_key is null").withColumns({c: F.lit(None).cast(found.schema[c].dataType) for c in ("base", "spans")})
    rows = keyed.where("text_key is not null").join(found, "text_key", "left").unionByName(clean)

    def count(kind: str) -> Column:
        return F.coalesce(F.size(F.filter("base", lambda s: s["kind"] == kind)), F.lit(0)).cast("long").alias(f"n_{kind}")

    base, spans = (F.coalesce(_joined(F.col(c)), F.lit("")) for c in ("base", "spans"))
    return rows.select("doc_id", *(count(kind) for kind, *_ in FORMS), F.sha2(base, 256).alias("base_sha256"), spans.alias("spans"))
