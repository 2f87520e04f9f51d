"""Personal data: fixed patterns plus terms that reveal a protected value, in column expressions only.

E-mail and IP addresses, card and phone numbers are the protected values.  A word that stands
in the texts with a value, and seldom elsewhere, gives the value away even after it is masked.
The corpus tells which words do: the share of the word's occurrences that are in texts with this
value estimates how much of the value's information the word discloses (1: the word alone
identifies it).  Few occurrences prove little, so the share is smoothed by how constantly the word
goes with the value.  Above one threshold every occurrence of the word in the texts with the
value is replaced by a general label, above a higher one it is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.spans import located, matches
from tessera.llm.storage import stored

# Each pattern can only start where the run of its characters starts (or where the last match ended), which
# finds the same matches as a plain search but passes over a long run once.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
PATTERNS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
KINDS = (*PATTERNS, "term")

TERM = r"\p{L}[\p{L}\p{N}'-]{2,}+"
#: Code points on either side of a value in which a word counts as near it.
NEAR = 40
#: Occurrences that the constancy of a word weighs as much as.
PRIOR = 4
#: In a corpus of so many texts, a word near a value is half as telling as in a very large one.
FEW_TEXTS = 100
GENERALISE, REMOVE = 0.5, 0.8
SPAN = "array<struct<kind_rank:int,start:int,end:int,kind:string,value:string>>"


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i + 1, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^0*(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.0*(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}$")
    if kind == "card":
        digits = F.translate(value, " -", "")
        return F.length(digits).between(13, 19) & passes_luhn(digits)
    if kind == "phone":
        return F.length(F.regexp_replace(value, "[^0-9]", "")).between(9, 15)
    return F.lit(True)


def with_values(docs: DataFrame, text: str = "text", out: str = "pii") -> DataFrame:
    """Add ``out``: the protected values of each text, by kind and position.  A NULL text has none."""
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select("*", *[matches(body, p).alias(f"_pii_{k}") for k, p in PATTERNS.items()])
    holds = lambda kind: lambda s: _holds(kind, s["value"])
    labelled = lambda rank, kind: lambda s: F.struct(
        F.lit(rank).alias("kind_rank"), s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"),
        s["value"].alias("value"))
    spans = [F.transform(F.filter(located(body, p, F.col(f"_pii_{k}")), holds(k)), labelled(i, k))
             for i, (k, p) in enumerate(PATTERNS.items())]
    found = F.concat(*spans)
    anything = F.greatest(*[F.size(f"_pii_{k}") for k in PATTERNS]) > 0
    return rows.select(*[c for c in docs.columns if c != out],
                       F.when(anything, found).otherwise(F.array().cast(SPAN)).alias(out))


def values_by_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row for each different text with a protected value: ``text_key, copies, body, pii``.

    ``text_key`` is the SHA-1 of the text.
    """
    # a filter on the spans would be evaluated with a search of its own; an empty explode is not
    found = with_values(docs.select(text), text, "pii").select(F.explode(F.when(F.size("pii") > 0, F.array(
        F.struct(F.sha1(text).alias("text_key"), F.struct(F.col(text).alias("body"), "pii").alias("found"))))).alias("t"))
    return (found.groupBy("t.text_key").agg(F.count("*").alias("copies"), F.first("t.found").alias("found"))
            .select("text_key", "copies", "found.body", "found.pii"))


def _mentions(values: DataFrame) -> DataFrame:
    """The words of each text by the values it holds: ``text_key, copies, holders, texts_held, term, n, places, near``.

    Values that stand in the very same texts share their words, so they count as one: ``holders``
    names that set of texts, ``texts_held`` is its size.  ``n`` counts the word in the text, ``places`` are
    those outside of values, and ``near`` tells whether one of them is close to one of the values.
    """
    found = values.select("text_key", F.explode("pii").alias("v")).select(
        "text_key", F.concat_ws(":", "v.kind", F.lower("v.value")).alias("entity"), "v.start", "v.end")
    digest = lambda i: F.bit_xor(F.xxhash64("text_key", F.lit(i)))
    holders = (found.select("entity", "text_key").distinct().groupBy("entity")
               .agg(F.count("*").alias("texts_held"), digest(0).alias("a"), digest(1).alias("b"))
               .select("entity", "texts_held", F.concat_ws(":", "texts_held", "a", "b").alias("holders")))
    held = (found.join(holders, "entity").groupBy("text_key", "holders", "texts_held")
            .agg(F.collect_list(F.struct("start", "end")).alias("held")))
    words = values.select("*", matches(F.col("body"), TERM).alias("found"))
    words = words.select("text_key", "copies", "pii", located(F.col("body"), TERM, F.col("found")).alias("words"))
    within = lambda spans, w, reach: F.exists(
        spans, lambda p: (p["start"] < w["end"] + reach) & (p["end"] > w["start"] - reach))
    flagged = F.transform("words", lambda w: F.struct(
        F.lower(w["value"]).alias("term"), w["start"].alias("start"), w["end"].alias("end"),
        within("pii", w, 0).alias("inside"), within("held", w, NEAR).alias("near")))
    rows = words.join(held, "text_key").select("text_key", "copies", "holders", "texts_held", F.explode(flagged).alias("w"))
    return (rows.groupBy("text_key", "copies", "holders", "texts_held", F.col("w.term").alias("term"))
            .agg(F.count("*").alias("n"),
                 F.collect_list(F.when(~F.col("w.inside"), F.struct("w.start", "w.end"))).alias("places"),
                 F.max(F.col("w.near") & ~F.col("w.inside")).alias("near"))
            .where(F.size("places") > 0))


def _share(n: Column, texts: Column, texts_near: Column, n_docs: int, elsewhere: Column | int = 0) -> Column:
    """How much of a value a word discloses that stands ``n`` times in ``texts`` of the texts with the value.

    It falls with every occurrence ``elsewhere``, so without these it is the most that the share can be.
    """
    # any word of a text is in that text, so the first one proves nothing; to stand near the value does, unless
    # the corpus is so small that every word is rare in it
    constancy = F.greatest(texts - 1, texts_near * n_docs / (n_docs + FEW_TEXTS)) / F.col("texts_held")
    return (n + PRIOR * constancy) / (n + elsewhere + PRIOR)


def revealing_terms(docs: DataFrame, values: DataFrame, text: str = "text") -> DataFrame:
    """Words to mask in texts with protected values: ``text_key`` (SHA-1 of the text) and ``terms``.

    ``values`` is the stored result of :func:`values_by_text` for ``docs``.  ``terms`` has the same
    fields as the spans of :func:`with_values`; its value is the replacement, a label or nothing.
    Copies of a text count once, as they tell nothing new about its words.  Words that could not reveal a value even
    if they stood nowhere else are left out before they are counted in all texts.
    """
    n_docs = docs.count()
    # all that is known of a word and the values of a single text is in one row
    at_most = _share(F.size("places"), F.lit(1), F.col("near").cast("int"), n_docs)
    mentions = stored(_mentions(values).where((F.col("texts_held") > 1) | (at_most >= GENERALISE)), "personal-data-words")
    pairs = mentions.groupBy("holders", "texts_held", "term").agg(
        F.sum(F.size("places")).alias("n"), F.sum(F.col("n") * F.col("copies")).alias("seen"),
        F.count("*").alias("texts"), F.count_if("near").alias("texts_near"))
    n, texts, texts_near = F.col("n"), F.col("texts"), F.col("texts_near")
    pairs = pairs.where(_share(n, texts, texts_near, n_docs) >= GENERALISE)
    everywhere = (docs.select(F.explode(matches(F.col(text), TERM)).alias("term"))
                  .groupBy(F.lower("term").alias("term")).agg(F.count("*").alias("total")))
    share = _share(n, texts, texts_near, n_docs, F.col("total") - F.col("seen"))
    revealing = (pairs.join(everywhere, "term").where(share >= GENERALISE)
                 .select("holders", "term", F.when(share >= REMOVE, "").otherwise("[TERM]").alias("value")))
    span = F.struct(F.lit(len(PATTERNS)).alias("kind_rank"), "start", "end", F.lit("term").alias("kind"), "value")
    return (mentions.join(revealing, ["holders", "term"])
            .select("text_key", "value", F.explode("places").alias("at")).select("text_key", "value", "at.*")
            .groupBy("text_key", "start", "end").agg(F.min("value").alias("value"))
            .groupBy("text_key").agg(F.array_sort(F.collect_list(span)).alias("terms")))


def scan_pii(docs: DataFrame, text: str = "text", out: str = "pii") -> DataFrame:
    """Add ``out``: protected values and the words that reveal them, by kind and position.

    Every row is kept, repeated ones too.  Rows whose text is NULL or holds no protected value
    get an empty array.  All texts are searched for values once; what is found is stored by the
    digest of the text and joined to the rows.
    """
    values = stored(values_by_text(docs, text), "personal-data-values")
    none = F.array().cast(SPAN)
    spans = (values.join(revealing_terms(docs, values, text), "text_key", "left")
             .select(F.col("text_key").alias("_pii_key"), F.concat("pii", F.coalesce("terms", none)).alias("_pii_spans")))
    keyed = docs.select(*[c for c in docs.columns if c != out], F.sha1(F.coalesce(text, F.lit(""))).alias("_pii_key"))
    return (keyed.join(spans, "_pii_key", "left")
            .select(*[c for c in docs.columns if c != out], F.coalesce("_pii_spans", none).alias(out)))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced: values by ``[EMAIL]``, ``[IP]`` ..., words by their replacement.

    Overlapping spans (a card number inside a phone number) are covered by the first one's label.
    """
    order = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("back"), s["end"].alias("end"),
        F.when(s["kind"] == "term", s["value"]).otherwise(
            F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).alias("label"))))
    step = F.aggregate(
        order, F.struct(F.lit(0).alias("at"), F.lit("").alias("done")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] >= acc["at"], F.concat(
                acc["done"], F.substr(text, acc["at"] + 1, s["start"] - acc["at"]), s["label"]))
            .otherwise(acc["done"]).alias("done")),
        lambda acc: F.concat(acc["done"], F.substr(text, acc["at"] + 1)))
    return F.when(F.size(spans) > 0, step).otherwise(text)
