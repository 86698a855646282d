"""Personal data in texts: fixed formats, and identifiers that their context gives away.

Mail addresses, IP addresses, card and phone numbers have formats of their own. They are the
seeds of a bootstrap: the words in front of them become patterns, each pattern is scored by
how often identifiers follow it, and each unknown identifier by the trusted patterns that it
follows. Identifiers found in this way support further patterns. After a few rounds over this
graph, trusted patterns mark identifiers without a known format.
All of it runs on Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.columns import col_ref
from pricelens.llm.spans import cutting, larger, let, running, spans
from pricelens.llm.tables import as_row, broadcast_if_small, field_of, written

_MAIL = "A-Za-z0-9._%+-"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
# Formats, in the order in which spans at the same place are listed. Quantifiers give nothing
# back and a match starts where a run starts, so long runs are read once.
FORMATS = {
    "email": rf"(?:\G|(?<![{_MAIL}]))[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*FORMATS, "id"]
# A word and what separates it from the identifier after it.
LEAD = r"(?<!\p{L})\p{L}++[ \t]*+[=:#]?+[ \t]*+[\"']?+"
# An identifier without a known format: a token with a digit, and groups of capitals and digits
# that follow it after single spaces. After a mark such as a colon, a few capitals may come first.
_TOKEN = r"[^\s\"',;()0-9]*+[0-9][^\s\"',;()]*+"
_GROUPS = r"(?:(?: (?=[A-Z-]*+[0-9])[A-Z0-9-]{2,}+(?![\p{L}\p{N}]))++(?: [A-Z](?![\p{L}\p{N}]))?+)?+"
CANDIDATE = rf"{LEAD}(?:(?<!\p{{L}})|(?=[0-9]))(?:(?<=[=:#\"'][ \t]?)[A-Z]{{1,4}} (?=[0-9]))?+{_TOKEN}{_GROUPS}"
ROUNDS = 3
TRUSTED_SCORE = 0.8
TRUSTED_SUPPORT = 4.5
KEPT_TRUST = 0.9
_SPANS = "array<struct<start:int,kind:int,end:int>>"
_TOKENS = "array<struct<c:struct<start:int,end:int,lead:string,token:string>,met:int>>"
_LAST = 2**31 - 1


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(found)).between(12, 19) & F.call_function("luhn_check", _digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return F.lit(True)


def known_formats(text: Column) -> Column:
    """Spans of all valid matches as ``start, kind, end``, sorted; ``kind`` is a place in `KINDS`."""
    hints = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike("[0-9][ -]?[0-9]"),
             "phone": text.contains("+")}
    none = F.array().cast(_SPANS)

    def found(kind: str) -> Column:
        valid = F.filter(spans(text, F.lit(FORMATS[kind])), lambda s: _valid(kind, s["found"]))
        return F.when(hints[kind], F.transform(valid, lambda s: F.struct(
            s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))).otherwise(none)

    return F.when(text.rlike("[0-9@]"), F.array_sort(F.concat(*map(found, FORMATS)))).otherwise(none)


def _pattern(lead: Column) -> Column:
    return F.regexp_replace(F.lower(lead), r"\s+", " ")


def _seeds(rows: DataFrame) -> DataFrame:
    """Every identifier of a known format, whatever its form, that a word leads to."""
    def seeds(cut: Callable[[Column, Column], Column]) -> Column:
        def seed(k: Column, i: Column) -> Column:
            # Only the text since the span before is searched, so a text is read once.
            before = cut(F.when(i > 0, F.get("known", i - 1)["end"]).otherwise(0), k["start"])
            return F.struct(k["start"].alias("start"), k["end"].alias("end"), F.regexp_extract(before, LEAD + r"\z", 0).alias("lead"),
                            F.xxhash64(cut(k["start"], k["end"])).alias("instance"))

        return F.transform("known", seed)

    found = F.when(F.size("known") > 0, cutting(F.col("text"), seeds))
    return (rows.select("id", "text_key", F.explode(found).alias("s")).filter("s.lead != ''")
            .select("id", "text_key", "s.start", "s.end", F.lit(True).alias("seed"), _pattern(F.col("s.lead")).alias("pattern"), "s.instance"))


def _first_met(tokens: Column, known: Column) -> Column:
    """For each token, with ``start`` and ``end``, the start of the first known span that it overlaps, or null.

    Both lists are merged by start. The farthest end before a token and the nearest start after
    it then tell, so no token is compared with every span.
    """
    def event(at: Column, end: Column, token: Column, stop: Column) -> Column:
        return F.struct(at.alias("at"), token.alias("token"), end.alias("end"), stop.alias("stop"))

    def merged(events: Column) -> Column:
        ends = running(F.transform(events, lambda e: e["end"]), larger)
        # Counted down from the largest position, the nearest start is the largest number.
        starts = F.reverse(running(F.reverse(F.transform(events, lambda e: F.when(e["token"] < 0, _LAST - e["at"]).otherwise(0))), larger))
        return let(ends, lambda reach: let(starts, lambda later: F.transform(
            F.filter(F.transform(events, lambda e, i: F.struct(
                e["token"].alias("token"), F.when(F.get(reach, i) > e["at"], e["at"])
                .when(_LAST - F.get(later, i) < e["stop"], _LAST - F.get(later, i)).alias("met"))),
                lambda e: e["token"] >= 0), lambda e: e["met"])))

    none = F.lit(0)
    events = F.concat(F.transform(known, lambda k: event(k["start"], k["end"], F.lit(-1), none)),
                      F.transform(tokens, lambda t, i: event(t["start"], none, i, t["end"])))
    return let(F.array_sort(events), merged)


def _candidates(rows: DataFrame) -> DataFrame:
    """Every identifier-like token outside the known formats."""
    def split_lead(c: Column) -> Column:
        return let(F.regexp_extract(c["found"], f"^{LEAD}", 0), lambda lead: F.struct(
            (c["start"] + F.length(lead)).alias("start"), c["end"].alias("end"), lead.alias("lead"),
            F.substring(c["found"], F.length(lead) + 1, F.length(c["found"])).alias("token")))

    tokens = F.when(F.col("text").rlike("[0-9]"), F.transform(spans(F.col("text"), F.lit(CANDIDATE)), split_lead))
    with_met = let(tokens, lambda t: F.when(F.size("known") > 0, F.arrays_zip(t.alias("c"), _first_met(t, F.col("known")).alias("met")))
                   .otherwise(F.transform(t, lambda c: F.struct(c.alias("c"), F.lit(None).cast("int").alias("met")))))
    start, token = F.col("found.c.start"), F.col("found.c.token")
    # Groups before a known identifier stand for themselves; a token that holds one is known already.
    clear = F.when(F.col("found.met").isNull(), token).otherwise(
        F.regexp_extract(F.substring(token, F.lit(1), F.col("found.met") - start), "^(.*) ", 1))
    return (rows.select("id", "text_key", F.explode(with_met.cast(_TOKENS)).alias("found"))
            .select("id", "text_key", start.alias("start"), F.regexp_replace(clear, r"[.:!?]+$", "").alias("token"),
                    _pattern(F.col("found.c.lead")).alias("pattern"))
            .filter(F.col("token").rlike("[0-9]"))
            .select("id", "text_key", "start", (F.col("start") + F.length("token")).alias("end"), F.lit(False).alias("seed"),
                    "pattern", F.xxhash64("token").alias("instance")))


def _contexts(rows: DataFrame) -> DataFrame:
    """Known and possible identifiers, each with its pattern: the word before it in lower case."""
    return _seeds(rows).unionByName(_candidates(rows))


def trusted_patterns(contexts: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Column ``pattern``: those with enough support whose identifiers score high on average.

    A pattern's score is the mean over its distinct identifiers, its support their sum. Seeds count
    1. Others count what the best trusted pattern that they follow scores, less a part, or 0. So
    identifiers that one context revealed lead to new contexts, and each step away from the seeds
    needs purer ones, which keeps the search from drifting. A score is final once
    its pattern is trusted, so patterns can support neither themselves nor each other in a circle.
    """
    edges = written(contexts.groupBy("pattern", "instance").agg(F.max("seed").alias("seed")), "personal-graph")
    vouched = edges.select("instance", F.lit(0.0).alias("best")).limit(0)
    trusted = edges.select("pattern", F.lit(0.0).alias("trust")).limit(0)
    for _ in range(rounds + 1):
        score = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0)))
        scored = edges.join(vouched, "instance", "left").groupBy("pattern").agg(
            F.avg(score).alias("trust"), F.sum(score).alias("support"))
        new = written(scored.filter((F.col("trust") >= TRUSTED_SCORE) & (F.col("support") >= TRUSTED_SUPPORT))
                      .join(trusted, "pattern", "left_anti").select("pattern", "trust"), "personal-scores")
        if new.isEmpty():
            break
        trusted = trusted.unionByName(new)
        vouched = broadcast_if_small(written(edges.filter("not seed").join(trusted, "pattern").groupBy("instance")
                                             .agg((F.max("trust") * KEPT_TRUST).alias("best")), "personal-vouched"))
    return trusted.select("pattern")


def _found_by_context(rows: DataFrame) -> DataFrame:
    """Columns ``id, text_key, more``: spans that trusted patterns add to a document."""
    contexts = written(_contexts(rows), "personal-contexts")
    trusted = broadcast_if_small(written(trusted_patterns(contexts), "personal-patterns"))
    span = F.struct(F.col("start"), F.lit(KINDS.index("id")).alias("kind"), F.col("end"))
    return written(contexts.filter("not seed").join(trusted, "pattern")
                   .groupBy("id", "text_key").agg(F.collect_set(span).alias("more")), "personal-found")


def _join_found(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Add ``spans``, the known and the discovered ones together."""
    found = broadcast_if_small(found).withColumnsRenamed({"id": "found_id", "text_key": "found_key"})
    same = (rows["text_key"] == found["found_key"]) & rows["id"].eqNullSafe(found["found_id"])
    together = F.array_sort(F.concat("known", F.coalesce("more", F.array().cast(_SPANS))))
    return rows.join(found, same, "left").withColumn("spans", together).drop("found_id", "found_key", "more")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id, known, spans``, arrays of ``start, kind, end`` in characters.

    ``known`` are spans with a fixed format, ``spans`` those and the ones found by context;
    ``kind`` is a place in `KINDS`. A null or empty text has none. Repeated rows stay.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(col_ref(id_col).alias("id"), text_of(text_col).alias("text"))
    rows = rows.select("id", "text", F.xxhash64("text").alias("text_key"), known_formats(text).alias("known"))
    known = written(rows.select("id", "text_key", "known"), "personal-known")
    return _join_found(known, _found_by_context(rows)).select("id", "known", "spans")


def text_of(name: str) -> Column:
    return F.coalesce(col_ref(name), F.lit(""))


def masked(text: Column, found: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans count as one."""
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])

    def replace(cut: Callable[[Column, Column], Column]) -> Column:
        def shown(reach: Column) -> Column:
            return F.transform(found, lambda s, i: F.when(s["start"] >= F.get(reach, i), F.concat(
                cut(F.get(reach, i), s["start"]), F.element_at(names, s["kind"] + 1))).otherwise(""))

        ends = F.transform(found, lambda s: s["end"])
        return F.concat(F.array_join(let(running(ends, larger), shown), ""), cut(F.array_max(ends), F.length(text)))

    return F.when(F.size(found) > 0, cutting(text, replace)).otherwise(text)


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return the documents, all rows and columns, with personal data masked in the text; null stays null."""
    text = F.coalesce(field_of(text_col), F.lit(""))
    rows = as_row(docs).select("row", field_of(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_key"),
                               known_formats(text).alias("known"))
    marked = _join_found(rows, _found_by_context(rows))
    clean = F.when(field_of(text_col).isNotNull(), masked(F.col("text"), F.col("spans")))
    return marked.select(F.col("row").withField(f"`{text_col}`", clean).alias("row")).select("row.*")
