"""Personal data in texts: e-mail and network addresses, card, phone and account numbers.

Patterns propose spans, checks on their digits confirm them, and words nearby raise the
score. Everything is a column expression, so it runs where Spark reads the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns match what their plain forms match from left to right. Possessive repeats and the
# look at the character before only keep long runs of the same characters from being read again.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Lengths of account numbers by country. They tell where a number printed in groups ends.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_GROUPED = "|".join(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])"
                    for length, countries in IBAN_LENGTHS.items())
IBAN = rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_GROUPED}|[A-Z0-9]{{15,34}}(?![A-Za-z0-9]))"
LOCAL_PHONE = r"(?<![0-9+.-])[0-9](?:[\x20()-]?[0-9]){7,11}(?![0-9.-])"

# Words that make a kind of data likelier when they stand shortly before it.
CONTEXT = {
    "email": "(?i)mail|contact|write",
    "ip": "(?i)server|host|address|login",
    "card": "(?i)card|credit|visa|pay",
    "phone": "(?i)phone|call|tel|mobile|fax",
    "iban": "(?i)iban|account|bank|transfer",
    "local_phone": "(?i)phone|call|tel|mobile|fax",
}
CONTEXT_CHARACTERS = 40
BASE = ("email", "ip", "card", "phone")
# Score of a confirmed span, and what a context word adds; spans under the least score are dropped.
SCORES = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "local_phone": 0.3}
CONTEXT_SCORE, LEAST_SCORE = 0.2, 0.5


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a card number's check digit is right."""
    places = F.sequence(F.lit(1), F.length(digits))
    digit = lambda at: F.ascii(F.substring(F.reverse(digits), at, F.lit(1))) - 48
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    total = F.aggregate(places, F.lit(0), lambda a, at: a + F.when(at % 2 == 0, doubled(digit(at))).otherwise(digit(at)))
    return (F.length(digits) > 0) & (total % 10 == 0)


def passes_mod_97(account: Column) -> Column:
    """Whether an international account number's check digits are right: letters count from 10."""
    moved = F.concat(F.substring(account, 5, 99), F.substring(account, 1, 4))
    value = lambda ch: F.when(F.ascii(ch) >= 65, F.ascii(ch) - 55).otherwise(F.ascii(ch) - 48)
    rest = F.aggregate(F.split(moved, ""), F.lit(0), lambda a, ch: F.when(ch == "", a).otherwise(
        (a * F.when(F.ascii(ch) >= 65, 100).otherwise(10) + value(ch)) % 97))
    return rest == 1


def _confirmed(kind: str, value: Column) -> Column:
    n = F.length(digits_of(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return n.between(16, 19) & passes_luhn(digits_of(value))
    if kind == "phone":
        return n.between(8, 15)
    if kind == "iban":
        return passes_mod_97(F.translate(value, " ", ""))
    return F.lit(True)


SPANS = "array<struct<start: int, end: int, value: string, before: string>>"


def matches(gaps: Column, values: Column) -> Column:
    """Start, end, value and the last characters before each match, from the texts between and of the matches.

    Positions count characters from 0; the end is exclusive. An array grows by being copied, so
    matches are added up in groups: first where each group starts, then the spans within it.
    """
    last = lambda text: F.when(F.length(text) > CONTEXT_CHARACTERS, F.substring(text, -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS)).otherwise(text)

    def past(place: Column, pair: Column) -> Column:
        """The place behind a match: its position and the characters before it."""
        at = place["at"] + F.length(pair["gap"]) + F.coalesce(F.length(pair["value"]), F.lit(0))
        text = F.concat(place["tail"], last(pair["gap"]), F.coalesce(pair["value"], F.lit("")))
        return F.struct(at.alias("at"), last(text).alias("tail"))

    def add(found: Column, pair: Column) -> Column:
        place = found["place"]
        start = place["at"] + F.length(pair["gap"])
        span = F.struct(start.alias("start"), (start + F.length(pair["value"])).alias("end"), pair["value"].alias("value"),
                        last(F.concat(place["tail"], last(pair["gap"]))).alias("before"))
        return F.struct(past(place, pair).alias("place"), F.when(pair["value"].isNull(), found["spans"]).otherwise(
            F.concat(found["spans"], F.array(span))).alias("spans"))

    def grouped(pairs: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(pairs))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(pairs), size), lambda at: F.slice(pairs, at, size))

    def starts(groups: Column) -> Column:
        """Each group with the place where it starts."""
        first = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"))
        places = F.aggregate(groups, F.struct(first.alias("place"), F.expr("cast(array() as array<struct<at: int, tail: string>>)").alias("all")),
                             lambda found, group: F.struct(F.aggregate(group, found["place"], past).alias("place"),
                                                           F.concat(found["all"], F.array(found["place"])).alias("all")),
                             lambda found: found["all"])
        return F.arrays_zip(groups.alias("pairs"), places.alias("place"))

    def spans(group: Column) -> Column:
        return F.aggregate(group["pairs"], F.struct(group["place"].alias("place"), F.expr(f"cast(array() as {SPANS})").alias("spans")),
                           add, lambda found: found["spans"])

    bound = lambda value, use: F.transform(F.array(value), use)[0]  # computes the value once
    pairs = F.arrays_zip(gaps.alias("gap"), values.alias("value"))
    return F.flatten(F.transform(bound(bound(pairs, grouped), starts), spans))


def with_matches(table: DataFrame, text_col: str, patterns: dict[str, str]) -> DataFrame:
    """``table`` with an array of matches for each named pattern; empty for most rows, and then cheap."""
    text = F.col(text_col)
    gaps = table.select("*", *(F.split(text, pattern, -1).alias(f"__{name}_gaps") for name, pattern in patterns.items()))
    values = gaps.select("*", *(F.when(F.size(f"__{name}_gaps") > 1, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
                                .alias(f"__{name}_values") for name, pattern in patterns.items()))
    found = {name: F.when(F.col(f"__{name}_values").isNotNull(), matches(F.col(f"__{name}_gaps"), F.col(f"__{name}_values")))
             .otherwise(F.expr(f"cast(array() as {SPANS})"))
             for name in patterns}
    return values.select(*table.columns, *(column.alias(name) for name, column in found.items()))


def _scored(kind: str) -> Column:
    """Confirmed spans of one kind with their scores."""
    def span(m: Column) -> Column:
        near = m["before"].rlike(CONTEXT[kind])
        score = F.lit(SCORES[kind]) + F.when(near, CONTEXT_SCORE).otherwise(0.0)
        return F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), score.alias("score"))

    found = F.transform(F.filter(F.col(f"__{kind}"), lambda m: _confirmed(kind, m["value"])), span)
    return F.filter(found, lambda s: s["score"] >= LEAST_SCORE)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, scores): one row per row.

    ``spans`` lists kind:start:end by kind and start, in characters, joined by commas; ``scores``
    has their scores in the same order. E-mail and IP addresses, card and phone numbers with a
    country code are counted; account numbers, and phone numbers without a country
    code behind a word such as "call", only stand in ``spans``. ``base_sha256`` hashes the list of
    the counted ones. A null text counts as empty.
    """
    patterns = {"__email": EMAIL, "__ip": IP, "__card": CARD, "__phone": PHONE, "__iban": IBAN, "__local_phone": LOCAL_PHONE}
    table = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("__text"))
    scored = with_matches(table, "__text", patterns).select("doc_id", *(_scored(kind).alias(kind) for kind in CONTEXT))
    joined = scored.select("*", F.concat(*BASE).alias("base"), F.concat(*BASE, "iban").alias("others"))
    alone = F.filter("local_phone", lambda s: ~F.exists("others", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    result = joined.select("*", F.concat("base", "iban", alone).alias("every"))
    return result.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("every")).alias("spans"),
        F.array_join(F.transform("every", lambda s: F.format_number(s["score"], 1)), ",").alias("scores"))
