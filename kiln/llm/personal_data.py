"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score.

Each kind has a pattern, a test of the matched text and a score.  A context word
within 40 characters before or after the match raises the score; a span is reported when its
score reaches ``MIN_SCORE``.  E-mail addresses, IP addresses, payment cards and
international phone numbers are certain enough without context; bank account
numbers need their mod-97 checksum, while local phone numbers and long hexadecimal
secrets need a context word.

Matches of one kind are leftmost and do not overlap; spans of different kinds may.
Positions count code points from 0, the end is exclusive.  Null and empty texts have
no spans, and an empty table gives an empty result.  Repeated rows have the same spans.  Time grows with a text's length,
however many matches it has.  Everything runs as DataFrame expressions, row by row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.text import free_name, table

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
BLOCK_CHARS = 1024
BLOCK_MATCHES = 256


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """True when a string of digits has a valid Luhn check digit."""

    def weighted(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when(i % 2 == 1, doubled).otherwise(digit)

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + weighted(i)) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """True when a bank account number (country, check digits, account) has remainder 1."""
    compact = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(compact, F.lit(5), F.length(compact)), F.substring(compact, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def _card(value: Column) -> Column:
    digits = _digits(value)
    return F.when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(False)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: ``needs`` is a cheap pattern every text with a match contains."""

    name: str
    pattern: str
    needs: str
    valid: Callable[[Column], Column]
    score: float
    context: str


# Length of a bank account number by country.
IBAN_LENGTHS = """
    AD24 AE23 AL28 AO25 AT20 AZ28 BA20 BE16 BF28 BG22 BH22 BI27 BJ28 BR29 BY28 CF27 CG27 CH21 CI28 CM27 CR22 CV25 CY28 CZ24
    DE22 DJ27 DK18 DO28 DZ26 EE20 EG29 ES24 FI18 FK18 FO18 FR27 GA27 GB22 GE22 GI23 GL18 GQ27 GR27 GT28 GW25 HN28 HR21 HU28
    IE22 IL23 IQ23 IR26 IS26 IT27 JO30 KM27 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MA28 MC27 MD24 ME22 MG27 MK19 ML28
    MN20 MR27 MT31 MU30 MZ25 NE28 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24
    SM27 SN28 SO23 ST25 SV28 TD27 TG28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30
"""


def _iban_pattern() -> str:
    """Account numbers of exactly their country's length, whole or in groups of four."""
    countries: dict[int, list[str]] = {}
    for entry in IBAN_LENGTHS.split():
        countries.setdefault(int(entry[2:]), []).append(entry[:2])
    forms = []
    for length, names in sorted(countries.items()):
        groups, rest = divmod(length - 4, 4)
        tail = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        forms.append(rf"(?:{'|'.join(names)})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{tail}")
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})\b"


# Unmatchable starts are skipped with lookbehinds and possessive quantifiers, so that
# long runs of letters or digits are read once; \G lets a match follow the last one.
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
BASE_KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda v: F.lit(True),
        0.9,
        "(?i)mail|contact|write",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "[0-9]",
        lambda v: v.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$"),
        0.6,
        r"(?i)\bip\b|address|host|server",
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){13,}+", "[0-9]", _card, 0.7, "(?i)card|visa|payment|account"),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda v: F.length(_digits(v)).between(10, 15),
        0.7,
        r"(?i)phone|tel\b|call|mobile|fax",
    ),
)
EXTRA_KINDS = (
    Kind(
        "iban",
        _iban_pattern(),
        "[A-Z]{2}[0-9]{2}",
        passes_mod97,
        0.8,
        "(?i)iban|account|bank",
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+()-])(?<![0-9)][\x20.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
        "[0-9]{3}[ .-][0-9]{4}",
        lambda v: F.lit(True),
        0.3,
        r"(?i)phone|tel\b|call|mobile|fax",
    ),
    Kind(
        "secret",
        r"\b[0-9A-Fa-f]{32,128}\b",
        "[0-9A-Fa-f]{32}",
        lambda v: v.rlike("[0-9]") & v.rlike("[A-Fa-f]"),
        0.3,
        "(?i)token|secret|key|password",
    ),
)


def find_spans(docs: DataFrame, kinds: tuple[Kind, ...] = BASE_KINDS + EXTRA_KINDS) -> tuple[DataFrame, str]:
    """``docs`` with one more column of spans sorted by position, and that column's name.

    A span is a struct of ``start, place, end`` (int), ``kind, value`` (string) and ``score``
    (double); ``place`` is the kind's place in ``kinds`` and breaks ties.
    """
    name = free_name(docs, "spans")
    text = F.coalesce(F.col("d.text"), F.lit(""))
    none = F.array().cast("array<string>")
    df = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d"))
    values = [
        F.when(text.rlike(k.needs), F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0))).otherwise(none).alias(f"v{i}")
        for i, k in enumerate(kinds)
    ]
    gaps = [F.when(F.size(f"v{i}") > 0, F.split(text, k.pattern, -1)).otherwise(none).alias(f"g{i}") for i, k in enumerate(kinds)]

    def each(sql: str, name: str) -> list[Column]:
        return [F.expr(sql.format(i=i, block=BLOCK_MATCHES)).alias(f"{name}{i}") for i in range(len(kinds))]

    found = F.greatest(*[F.size(f"v{i}") for i in range(len(kinds))]) > 0 if len(kinds) > 1 else F.size("v0") > 0
    blocks = F.when(found, F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))).otherwise(none).alias("blocks")
    located = df.select("d", *values).select("*", *gaps, blocks).select("*", *each(_WITHIN, "w"))
    located = located.select("*", *each(_OVER, "t")).select("*", *each(_STARTS, "s"))
    spans = F.concat(*[_confirmed(k, i) for i, k in enumerate(kinds)])
    return located.select("d.*", F.array_sort(spans).alias(name)), name


# The end of each match is the total length of all gaps and matches up to it.  Totals are taken within blocks
# of matches and then over the blocks, as each step copies the totals before it.
_TOTALS = (
    "aggregate({steps}, named_struct('at', 0, 'all', CAST(array() AS ARRAY<INT>)),"
    " (a, x) -> named_struct('at', a.at + x, 'all', concat(a.all, array(a.at + x))), a -> a.all)"
)
_WITHIN = (
    "IF(size(v{i}) = 0, CAST(array() AS ARRAY<ARRAY<INT>>), transform(sequence(0, (size(v{i}) - 1) DIV {block}), b -> "
    + _TOTALS.format(steps="zip_with(slice(g{i}, b * {block} + 1, least({block}, size(v{i}) - b * {block})), slice(v{i}, b * {block} + 1, {block}), (x, y) -> length(x) + length(y))")
    + "))"
)
_OVER = _TOTALS.format(steps="transform(w{i}, x -> element_at(x, -1))")
_STARTS = (
    "zip_with(v{i}, flatten(transform(w{i}, (x, b) -> transform(x, e -> e + IF(b = 0, 0, t{i}[b - 1])))), (v, e) -> e - length(v))"
)


def _excerpt(start: Column, end: Column) -> Column:
    """The text from ``start`` to ``end``, at most a block apart; the cost doesn't depend on where in the text they are."""
    block = F.floor(start / BLOCK_CHARS).cast("int")
    both = F.concat_ws("", F.get("blocks", block), F.get("blocks", block + 1))
    return F.substring(both, start - block * BLOCK_CHARS + 1, end - start)


def _confirmed(kind: Kind, place: int) -> Column:
    """The spans of one kind that pass its test and reach the score."""

    def span(value: Column, i: Column) -> Column:
        start = F.col(f"s{place}")[i]
        end = start + F.length(value)
        before = _excerpt(F.greatest(start - CONTEXT_CHARS, F.lit(0)), start)
        near = before.rlike(kind.context) | _excerpt(end, end + CONTEXT_CHARS).rlike(kind.context)
        return F.struct(
            start.alias("start"),
            F.lit(place).alias("place"),
            end.alias("end"),
            F.lit(kind.name).alias("kind"),
            value.alias("value"),
            F.when(kind.valid(value), kind.score + F.when(near, 0.3).otherwise(0.0)).otherwise(0.0).alias("score"),
        )

    return F.filter(F.transform(F.col(f"v{place}"), span), lambda s: s["score"] >= MIN_SCORE)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found, spans = find_spans(table(spark, data_dir, "documents").select("doc_id", "text"))
    names = [k.name for k in BASE_KINDS]
    base = F.filter(F.col(spans), lambda s: s["kind"].isin(*names))
    kinds = F.transform(F.col(spans), lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{n}") for n in names]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col(spans)).alias("spans"))
