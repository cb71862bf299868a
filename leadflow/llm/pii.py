"""Personal data in texts: email and IP addresses, card, phone, account and identity numbers.

Regular expressions propose spans; checksums (Luhn for cards, mod 97 for bank
accounts) and number ranges confirm or drop them; and words shortly before a
span, such as "card" or "call", raise its score. Everything runs as column
expressions inside the scan, without a shuffle.

Each pattern begins only where a run of its characters begins and never gives
characters back, so the time grows in proportion to the text, however long its
runs of digits or letters are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
#: A span's score must reach this, except for kinds that are certain by their form.
MIN_SCORE = 0.5
_CONTEXT_CHARS = 40
#: Matches whose spans are gathered together: each one added copies those before it in its slice alone.
_TOGETHER = 256


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _is_card(found: Column) -> Column:
    return F.length(_digits(found)).between(16, 19) & F.call_function("luhn_check", _digits(found))


def _is_account(found: Column) -> Column:
    """Mod 97 of the number with its first four characters moved behind and letters as 10-35."""
    packed = F.regexp_replace(found, " ", "")
    turned = F.concat(F.substr(packed, F.lit(5)), F.left(packed, F.lit(4)))

    def step(rest: Column, letter: Column) -> Column:
        value = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), letter) - 1
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


#: Length of the account numbers of each country in the IBAN registry.
_ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """An account number as long as its country's are, whatever follows it; other countries' end with the run."""
    known = "|".join(
        rf"(?:{'|'.join(names.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{size - 4}}}+" for size, names in _ACCOUNT_LENGTHS.items()
    )
    others = rf"(?!{'|'.join(' '.join(_ACCOUNT_LENGTHS.values()).split())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}+"
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{known}|{others})\b"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: how it looks, what confirms it and which words announce it."""

    name: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context: str


KINDS = (
    Kind(
        "email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda x: F.lit(True), 0.9, "mail|contact|write",
    ),
    Kind(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda x: x.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}\z"), 0.6, "ip|address|host|server",
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, 0.8, "card|visa|credit|pay"),
    Kind(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda x: F.length(_digits(x)).between(8, 15), 0.7, "phone|call|tel|mobile|fax",
    ),
)
#: Further kinds; the last is a mere number unless the words before it say otherwise.
MORE_KINDS = (
    Kind("iban", _account_pattern(), _is_account, 0.8, "iban|account|bank"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda x: F.lit(True), 0.3, "ssn|social security"),
)


def _spans(found: Column, between: Column, kind: Kind) -> Column:
    """The confirmed spans among the matches ``found``, placed by adding up the text ``between`` them."""

    def step(state: Column, i: Column) -> Column:
        start = state["at"] + F.length(between[i])
        end = start + F.length(found[i])
        near = F.lower(F.right(between[i], F.lit(_CONTEXT_CHARS))).rlike(rf"\b(?:{kind.context})")
        score = F.when(near, min(1.0, kind.score + 0.3)).otherwise(kind.score)
        span = F.array(F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score")))
        good = kind.confirms(found[i]) & (score >= MIN_SCORE)
        return F.struct(end.alias("at"), F.when(good, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(_SPANS)
    last = F.size(found) - 1

    def slice_step(state: Column, first: Column) -> Column:
        places = F.sequence(first, F.least(first + _TOGETHER - 1, last))
        own = F.aggregate(places, F.struct(state["at"].alias("at"), none.alias("spans")), step)
        # As an argument the slice is folded once.
        return F.transform(F.array(own), lambda x: F.struct(
            x["at"].alias("at"), F.concat(state["parts"], F.array(x["spans"])).alias("parts")))[0]

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("parts"))
    folded = F.aggregate(F.sequence(F.lit(0), last, F.lit(_TOGETHER)), empty, slice_step, lambda s: F.flatten(s["parts"]))
    return F.when(F.size(found) > 0, folded).otherwise(none)


def with_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``personal_data``: the spans (kind, start, end, score) of each text, by kind, then start.

    Positions count code points from 0, the end is exclusive. NULL and empty
    texts have no spans. Spans of different kinds may overlap. A column named
    ``personal_data`` is replaced; all others stay.
    """
    text = F.coalesce(F.col("_row")[text_col], F.lit(""))
    kinds = [*KINDS, *MORE_KINDS]
    rows = docs.select(F.struct(*docs.columns).alias("_row"))
    found = rows.select("_row", *(F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)).alias(k.name) for k in kinds))
    parts = [F.when(F.size(k.name) > 0, F.split(text, k.pattern, -1)).alias(f"_{k.name}") for k in kinds]
    found = found.select("*", *parts)
    spans = F.concat(*(_spans(F.col(k.name), F.col(f"_{k.name}"), k) for k in kinds))
    kept = [F.col("_row")[c].alias(c) for c in docs.columns if c != "personal_data"]
    return found.select(*kept, spans.alias("personal_data"))
