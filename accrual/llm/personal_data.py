"""Find personal data, and the terms that give it away, with Spark's own functions.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Removing
only those can leave a document whose other words still tell whose data it held. So the
corpus is asked how much each term reveals: in how many documents a term occurs, and in how
many of them it stands together with one protected value. A term that mostly occurs with that
value, far more often than chance would have it, discloses it, so such terms are generalised
too, also in documents that do not hold the value. Most texts also hold ordinary words that are
merely rare; those are told from names by where they stand and by how many rivals they have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accrual.session import stored

#: Kinds in their order. A match is as long as it can be and never starts inside a run that
#: failed, so each text is read once; possessive repeats keep long runs off the stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Without this a text cannot match; cheaper to look for than the pattern.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of a card number pass the Luhn check."""
    reverse = F.reverse(_digits(value))

    def weighed(place: Column) -> Column:
        digit = F.substring(reverse, place, F.lit(1)).cast("int")
        double = digit * 2
        return F.when(place % 2 == 1, digit).otherwise(F.when(double > 9, double - 9).otherwise(double))

    places = F.transform(F.sequence(F.lit(1), F.length(reverse)), weighed)
    return F.aggregate(places, F.lit(0), lambda total, digit: total + digit) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(14, 19), _luhn(value)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _matches(text: Column, pattern: Column) -> Column:
    """``start, end, value`` of each match: what lies between the matches gives their places."""
    found = F.struct(F.split(text, pattern, -1).alias("gaps"),
                     F.regexp_extract_all(text, pattern, F.lit(0)).alias("values"))

    def places(parts: Column) -> Column:
        pairs = F.zip_with(F.slice(parts["gaps"], 1, F.size(parts["values"])), parts["values"],
                           lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
        empty = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")

        def add(done: Column, pair: Column) -> Column:
            start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + pair["gap"]
            end = start + F.length(pair["value"])
            return F.concat(done, F.array(F.struct(start.alias("start"), end.alias("end"),
                                                   pair["value"].alias("value"))))
        return F.when(F.size(pairs) == 0, empty).otherwise(F.aggregate(pairs, empty, add))

    # a one-element array lets both parts be computed once and then named
    return F.element_at(F.transform(F.array(found), places), 1)


def _spans(text: Column, kind: str, rank: int) -> Column:
    """The valid matches of one kind."""
    none = F.expr("cast(array() as array<struct<start:int,rank:int,end:int,kind:string,value:string>>)")
    spans = F.transform(
        F.filter(_matches(text, F.lit(PATTERNS[kind])), lambda match: _valid(kind, match["value"])),
        lambda match: F.struct(match["start"].alias("start"), F.lit(rank).alias("rank"),
                               match["end"].alias("end"), F.lit(kind).alias("kind"),
                               match["value"].alias("value")))
    return F.when(F.contains(text, F.lit(HINTS[kind])), spans).otherwise(none)


def pattern_spans(text: Column) -> Column:
    """All valid matches as ``start, rank, end, kind, value`` in order of start, then kind.

    Places count code points from 0, ends exclusive. A null text has none.
    """
    return F.array_sort(F.concat(*(_spans(text, kind, rank) for rank, kind in enumerate(PATTERNS))))


def _terms(text: Column) -> Column:
    """The distinct lower-case words."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda word: word != ""))


def _near(text: Column, spans: Column, reach: int) -> Column:
    """The distinct words that stand wholly within ``reach`` characters of a span."""
    def beside(span: Column) -> Column:
        # one character more on the far side tells a whole word from the end of a longer one
        first = F.greatest(span["start"] - reach - 1, F.lit(0))
        before = F.substring(text, first + 1, span["start"] - first)
        after = F.substring(text, span["end"] + 1, F.lit(reach + 1))
        return F.concat_ws(" ", F.when(first > 0, F.regexp_replace(before, r"^\p{L}+", "")).otherwise(before),
                           F.when(F.length(after) > reach, F.regexp_replace(after, r"\p{L}+$", "")).otherwise(after))
    return _terms(F.array_join(F.transform(spans, beside), " "))


def disclosing_terms(docs: DataFrame, held: DataFrame, share: float, gain: float, bits: float) -> DataFrame:
    """``term, elsewhere``: terms that give a protected value away.

    ``held`` has a row for each of ``docs`` with personal data: a ``key`` that equal texts
    share, the distinct ``values`` and ``terms``, and those of the terms ``near`` a value. A term counts when at least ``share`` of
    the documents with it hold one value, and seeing the term tells at least the part ``gain``
    of what naming the value would tell. All texts with both must tell ``bits`` bits together,
    or it may be chance; copies of a text are no further evidence. How likely the value is with
    the term is estimated as if one more text with the term held the value as often as any
    document does, so a single text is evidence too, but weaker than several.

    Every rare word of a text passes these tests. So a term that is never near a value must also
    stand out: with n terms that as many texts or more show with the value, itself included, it
    takes 2 ** (n - 1) such texts. ``elsewhere`` tells whether the term also stands in documents
    without any value.
    """
    texts = stored(held.groupBy("key").agg(F.first("values").alias("values"), F.first("terms").alias("terms"),
                                           F.first("near").alias("near"), F.count(F.lit(1)).alias("copies")), "personal")
    total = docs.agg(F.count("text").alias("total"))
    documents = (docs.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term")
                 .agg(F.count(F.lit(1)).alias("documents")))
    terms = (texts.select("key", "copies", F.explode("near").alias("term"), F.lit(True).alias("near"))
             .union(texts.select("key", "copies", F.explode(F.array_except("terms", "near")), F.lit(False))))
    # one value cannot reach a share that all values together miss
    spread = (terms.groupBy("term").agg(F.sum("copies").alias("held")).join(documents, "term")
              .where(F.col("held") / F.col("documents") >= share))
    values = texts.select("key", "copies", F.explode("values").alias("value"))
    holders = values.groupBy("value").agg(F.sum("copies").alias("holders"), F.count(F.lit(1)).alias("texts"))
    # values that only one text holds have the same counts there, so one stands for all of them
    group = F.when(F.col("texts") > 1, F.col("value")).otherwise(F.concat(F.lit("text "), "key"))
    values = values.join(holders, "value").select("key", "holders", group.alias("value")).distinct()
    together = (terms.join(spread, "term").join(values, "key")
                .where(F.col("holders") / F.col("documents") >= share)
                .groupBy("term", "value", "documents", "held", "holders")
                .agg(F.count(F.lit(1)).alias("texts"), F.sum("copies").alias("together"),
                     F.max("near").alias("near")))
    part = F.col("together") / F.col("documents")
    known = F.col("holders") / F.col("total")
    given = (F.col("texts") + known) / (F.col("texts") / part + 1)
    told = F.log2(given / known)
    telling = stored(together.where(part >= share).join(F.broadcast(total))  # one row
                     .where((told >= gain * -F.log2(known)) & (told * F.col("texts") >= bits))
                     .select("term", "value", "texts", "near", (F.col("held") < F.col("documents")).alias("elsewhere")),
                     "personal")
    # counted per number of texts first, so that a value with very many terms is no large group
    rivals = (telling.groupBy("value", "texts").agg(F.count(F.lit(1)).alias("n"))
              .select("value", "texts", F.sum("n").over(Window.partitionBy("value").orderBy(F.desc("texts"))).alias("n"))
              .where(F.log2("texts") >= F.col("n") - 1))
    distinct = telling.where("NOT near").join(rivals, ["value", "texts"], "left_semi")
    return telling.where("near").union(distinct.select(telling.columns)).select("term", "elsewhere").distinct()


def personal_spans(docs: DataFrame, share: float = 0.8, gain: float = 0.8, bits: float = 8.0,
                   reach: int = 30, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, version, spans``: personal data and disclosing terms of every row of ``docs``.

    ``spans`` are ``start, rank, end, kind, value`` by start; terms have kind ``term``.
    ``version`` is a hash of the text, which tells rows apart that share a ``doc_id``; repeated
    rows are returned each. Null texts have no spans. Terms within ``reach`` characters of a value
    are near it, see :func:`disclosing_terms` for the other limits. A document with very many
    matches costs the square of their number in copying small arrays.
    """
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("version"),
                        F.col(text).alias("text"))
    values = F.array_distinct(F.transform("spans", lambda span: span["value"]))
    found = stored(plain.withColumn("spans", F.coalesce(pattern_spans(F.col("text")), F.array()))
                   .select("doc_id", "version", "spans", values.alias("values"),
                           F.when(F.size("spans") > 0, _terms(F.col("text"))).alias("terms"),
                           F.when(F.size("spans") > 0, _near(F.col("text"), F.col("spans"), reach)).alias("near")),
                   "personal")
    held = found.where("terms IS NOT NULL")
    keyed = held.select(F.col("version").alias("key"), "values", "terms", "near")
    telling = stored(disclosing_terms(plain, keyed, share, gain, bits), "personal")

    def matched(rows: DataFrame, terms: DataFrame) -> DataFrame:
        return rows.select("doc_id", "version", F.explode("terms").alias("term")).join(terms.select("term"), "term")

    # most telling terms stand only in documents with a value; the others need a look for the rest
    words = (matched(held, telling)
             .union(matched(plain.withColumn("terms", _terms(F.col("text"))), telling.where("elsewhere"))))
    wanted = (words.groupBy("doc_id", "version").agg(F.collect_set("term").alias("terms"))
              .select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "terms"))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    terms = F.transform(_matches(F.col("text"), pattern), lambda match: F.struct(
        match["start"].alias("start"), F.lit(len(PATTERNS)).alias("rank"), match["end"].alias("end"),
        F.lit("term").alias("kind"), match["value"].alias("value")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    extra = (plain.join(stored(wanted, "personal"), same).dropDuplicates(["doc_id", "version"])
             .select("_id", "_version", terms.alias("more")))
    return (found.select("doc_id", "version", "spans").join(extra, same, "left")
            .select("doc_id", "version",
                    F.array_sort(F.concat("spans", F.coalesce("more", F.array()))).alias("spans")))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans merge."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def replace(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        added = F.when(span["start"] >= state["at"],
                       F.concat(between, F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.concat(state["done"], added).alias("done"))

    cleaned = F.aggregate(spans, start, replace, lambda end: F.concat(
        end["done"], F.substring(text, end["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cleaned).otherwise(text)


def sanitised(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """``docs`` with personal data and disclosing terms generalised in ``text``.

    All columns and rows stay. ``limits`` are those of :func:`personal_spans`.
    """
    found = (personal_spans(docs, doc_id=doc_id, text=text, **limits).where(F.size("spans") > 0)
             .dropDuplicates(["doc_id", "version"]))
    same = docs[doc_id].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs[text]) == found["version"])
    cleaned = F.coalesce(redacted(docs[text], found["spans"]), docs[text]).alias(text)
    return docs.join(found, same, "left").select(*(cleaned if c == text else docs[c] for c in docs.columns))


def personal_data_report(spark, source_dir: str) -> DataFrame:
    """Personal data of all ``documents``: counts by kind, places and a digest of the places."""
    found = personal_spans(spark.read.parquet(f"{source_dir}/documents.parquet"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("bigint").alias(f"n_{kind}")
              for rank, kind in enumerate(PATTERNS)]
    base = F.filter("spans", lambda s: s["rank"] < len(PATTERNS))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
