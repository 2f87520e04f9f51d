"""Secret scan: credential patterns plus a randomness test battery, in column expressions only.

Besides three fixed patterns (assignments to a credential name, access keys, long hexadecimal
runs) every long run of key characters is tested.  Its encoding is inferred from the characters
used; then

* a chi-squared statistic compares its symbols with a uniform alphabet.  Ordinary text departs
  from uniformity by a known amount for each symbol, so the probability that text of this
  length looks so uniform is a p-value whose power grows with the length;
* a runs test and a lag-one serial correlation throw out ordered or repeating runs, such as
  ``0123456789abcdef...``, whose symbols are uniform but not random.

The p-values of the whole corpus, by encoding and length class, go through the
Benjamini-Hochberg procedure, so a fixed share of the reports is expected to be false, whatever
the number of harmless runs of that length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.spans import located, matches
from tessera.llm.storage import stored

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Runs long enough for the tests to tell a key from a word.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

#: Encoding: the pattern that infers it, its alphabet in order, and how far ordinary text departs from
#: uniformity (alphabet size times the sum of squared symbol frequencies, less 1; for base64, names in mixed case).
ENCODINGS = {
    "hex": (r"^(?:[0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", 0.6),
    "base32": (r"^[A-Z2-7]+$", "abcdefghijklmnopqrstuvwxyz234567", 1.1),
    "base64": (r"^(?=.*[A-Z])(?=.*[a-z])|^(?=.*[0-9])(?=.*[A-Za-z])",
               "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 1.6),
}
FALSE_REPORTS = 0.05
#: Two-sided limit of the runs and serial-correlation statistics, about one random key in a thousand.
ORDER_LIMIT = 3.3
STEPS_PER_DECADE = 20


def normal_below(z: Column) -> Column:
    """Standard normal distribution function (logistic form, absolute error below 0.0002)."""
    return 1 / (1 + F.exp(-1.5976 * z - 0.07056 * z * z * z))


def _encoding(value: Column) -> Column:
    found = F.lit(None).cast("string")
    for name, (pattern, _, _) in reversed(ENCODINGS.items()):
        found = F.when(value.rlike(pattern), F.lit(name)).otherwise(found)
    return found


def _by_encoding(encoding: Column, pick) -> Column:
    found = F.lit(None)
    for name, entry in ENCODINGS.items():
        found = F.when(encoding == name, F.lit(pick(entry))).otherwise(found)
    return found


def _tested(span: Column) -> Column:
    """The span with its encoding, length class and p-value; the p-value is 1 where order shows."""
    value, encoding = span["value"], _encoding(span["value"])

    def statistics(encoding: Column) -> Column:
        alphabet = _by_encoding(encoding, lambda e: e[1])
        text = F.when(encoding == "base64", F.translate(value, "-_", "+/")).otherwise(F.lower(value))
        symbols = F.transform(F.split(text, ""), lambda c: F.instr(alphabet, c).cast("double"))
        n, k = F.length(value).cast("double"), F.length(alphabet).cast("double")
        departs = _by_encoding(encoding, lambda e: e[2])

        def battery(symbols: Column) -> Column:
            squares = F.aggregate(F.array_distinct(symbols), F.lit(0.0), lambda s, x: s + F.pow(
                F.size(F.filter(symbols, lambda y: y == x)).cast("double"), F.lit(2.0)))
            chi = k / n * squares - n
            mean = F.aggregate(symbols, F.lit(0.0), lambda s, x: s + x) / n
            pairs = F.zip_with(F.slice(symbols, 1, F.size(symbols) - 1), F.slice(symbols, 2, F.size(symbols) - 1),
                               lambda a, b: F.struct(a.alias("a"), b.alias("b")))
            spread = F.aggregate(symbols, F.lit(0.0), lambda s, x: s + (x - mean) * (x - mean))
            serial = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - mean) * (p["b"] - mean)) \
                / F.greatest(spread, F.lit(1e-9)) * F.sqrt(n)
            high = F.size(F.filter(symbols, lambda x: x > k / 2)).cast("double")
            runs = 1 + F.size(F.filter(pairs, lambda p: (p["a"] > k / 2) != (p["b"] > k / 2)))
            expected = 2 * high * (n - high) / n
            variance = F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-9))
            run_score = (runs - 1 - expected) / F.sqrt(variance)
            text_mean, text_spread = k - 1 + n * departs, F.sqrt(2 * (k - 1 + 2 * n * departs))
            looks_random = (F.abs(serial) < ORDER_LIMIT) & (F.abs(run_score) < ORDER_LIMIT)
            return F.when(looks_random, normal_below((chi - text_mean) / text_spread)).otherwise(1.0)

        p = F.element_at(F.transform(F.array(symbols), battery), 1)
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), value.alias("value"),
                        F.concat_ws("/", encoding, F.floor(F.log2(n))).alias("klass"),
                        F.round(-F.log10(F.greatest(p, F.lit(1e-12))) * STEPS_PER_DECADE).cast("int").alias("rank"))

    return F.element_at(F.transform(F.array(encoding), statistics), 1)


def discovery_limits(counts: list[tuple[str, int, int]], level: float = FALSE_REPORTS) -> dict[str, int]:
    """Benjamini-Hochberg by class: the least rank (a p-value on a log scale) that is reported.

    ``counts`` has (class, rank, how many); there are at most a few thousand of them.  A class
    in which nothing is reported is left out.
    """
    classes: dict[str, list[tuple[int, int]]] = {}
    for klass, rank, n in counts:
        classes.setdefault(klass, []).append((rank, n))
    limits = {}
    for klass, ranks in classes.items():
        total, above = sum(n for _, n in ranks), 0
        for rank, n in sorted(ranks, reverse=True):
            above += n
            if 10 ** (-rank / STEPS_PER_DECADE) <= level * above / total:
                limits[klass] = rank
    return limits


def scan_secrets(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``secrets``: ``array<struct<start, kind_rank, end, kind, value>>`` of every row, by position.

    A NULL text counts as empty and has no secrets; repeated rows are kept and scanned alike;
    other columns are ignored.  Spans of one kind never overlap, those of different kinds may.
    """
    rows = docs.select(*[F.col(k).alias(f"key_{i}") for i, k in enumerate(keys)],
                       F.coalesce(F.col(text), F.lit("")).alias("body"))
    patterns = dict(zip(KINDS, (ASSIGN, ACCESS, HEX, CANDIDATE), strict=True))
    rows = rows.select("*", *[matches(F.col("body"), p).alias(f"{k}_found") for k, p in patterns.items()])
    rows = rows.select("*", *[located(F.col("body"), p, F.col(f"{k}_found")).alias(f"{k}_spans")
                              for k, p in patterns.items()])
    rows = rows.select(*[c for c in rows.columns if c.startswith("key_")],
                       F.filter("assign_spans", lambda s: F.length(
                           F.regexp_extract(s["value"], ASSIGN, 1)) >= 6).alias("assign"),
                       F.col("access_spans").alias("access"), F.col("hex_spans").alias("hex"),
                       F.transform(F.filter("random_spans", lambda s: _encoding(s["value"]).isNotNull()),
                                   _tested).alias("random"))
    rows = stored(rows, "secret-scan")
    counts = (rows.where(F.size("random") > 0).select(F.explode("random").alias("s"))
              .groupBy("s.klass", "s.rank").count().collect())
    limits = discovery_limits([tuple(r) for r in counts])
    is_random = lambda s: F.lit(False)
    if limits:
        table = F.create_map(*[F.lit(x) for item in limits.items() for x in item])
        is_random = lambda s: F.coalesce(s["rank"] >= F.element_at(table, s["klass"]), F.lit(False))
    labelled = lambda rank, kind: lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("kind_rank"), s["end"].alias("end"), F.lit(kind).alias("kind"),
        s["value"].alias("value"))
    listed = [F.transform(F.filter(k, is_random) if k == "random" else F.col(k), labelled(i, k))
              for i, k in enumerate(KINDS)]
    return rows.select(*[F.col(f"key_{i}").alias(k) for i, k in enumerate(keys)],
                       F.array_sort(F.concat(*listed)).alias("secrets"))
