"""Personal data in texts: patterns propose, checksums confirm, context decides.

Email addresses, IP addresses, payment cards and international phone numbers are
taken whenever their pattern and check hold. Weaker patterns (an IBAN, a national
phone number, an identity number, a secret key) start from a lower score, which
a passed checksum or a telling word just before them raises. Everything is a
column expression over one text, so no row moves and no Python runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read_corpus

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    small = lambda part: F.regexp_replace(part, "^0+", "").rlike(r"^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")
    return F.forall(F.split(value, r"\."), small)


def _is_card(value: Column) -> Column:
    return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    """Country code and check digits go last, letters count from 10; the number is 1 modulo 97."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    step = lambda rest, c: F.when(c < "A", rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97
    return F.length(plain).between(15, 34) & (F.aggregate(F.split(turned, ""), F.lit(0), step) == 1)


@dataclass(frozen=True)
class Kind:
    """A kind of span: its pattern, check, score without context and telling words.

    ``sign`` matches in every text that has such a span.
    """

    name: str
    pattern: str
    score: float
    words: str
    check: Callable[[Column], Column] | None = None
    sign: str = "[0-9]"


# Possessive quantifiers and the guards before a run give the same matches as the
# plain patterns, in time that grows only with the text.
BASE_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.7,
         "mail|contact|write", sign="@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "ip|host|server|address", _is_ip),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.7, "card|visa|master|credit|debit|pay", _is_card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, "phone|tel|call|mobile|fax", _is_phone),
)
MORE_KINDS = (
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", 0.6, "iban|account|bank", _is_iban),
    Kind("local_phone", r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])", 0.3,
         "phone|tel|call|mobile|fax"),
    Kind("identity", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, "ssn|social|security|identity|passport"),
    Kind("secret", r"(?<![A-Za-z0-9])[A-Za-z0-9_/+-]{20,}+", 0.3, r"(?:token|secret|password|api.?key)\W{0,6}$",
         sign="(?iu)token|secret|password|api.?key"),
)


def _spans(kind: Kind, rank: int) -> Column:
    """Confirmed spans of one kind in column ``text``: (start, rank, end, kind, score), ends exclusive."""
    text = F.col("text")
    hits = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    # The texts between the matches give the place of each match.
    parts = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), hits.alias("hit"))
    placed = F.aggregate(
        parts, F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,hit:string>>").alias("found")),
        lambda done, part: F.struct(
            (done["at"] + F.length(part["gap"]) + F.coalesce(F.length(part["hit"]), F.lit(0))).alias("at"),
            F.when(part["hit"].isNull(), done["found"]).otherwise(F.concat(done["found"], F.array(F.struct(
                (done["at"] + F.length(part["gap"])).alias("start"), part["hit"].alias("hit"))))).alias("found")),
        lambda done: done["found"])

    def scored(hit: Column) -> Column:
        before = F.lower(F.substring(text, F.greatest(hit["start"] - CONTEXT_CHARS, F.lit(0)) + 1,
                                     F.least(hit["start"], F.lit(CONTEXT_CHARS))))
        score = F.lit(kind.score) + F.when(before.rlike(kind.words), CONTEXT_SCORE).otherwise(0.0)
        return F.struct(hit["start"].alias("start"), F.lit(rank).alias("rank"),
                        (hit["start"] + F.length(hit["hit"])).alias("end"), F.lit(kind.name).alias("kind"),
                        score.alias("score"))

    confirmed = placed if kind.check is None else F.filter(placed, lambda hit: kind.check(hit["hit"]))
    return F.filter(F.transform(confirmed, scored), lambda s: s["score"] >= MIN_SCORE)


def with_spans(docs: DataFrame, out: str = "spans") -> DataFrame:
    """``docs`` with an array column of (start, rank, end, kind, score), by start, then kind.

    Positions count code points, ends are exclusive. Spans of one kind never
    overlap; those of two kinds may. Null and empty texts have none.
    """
    kinds = list(enumerate(BASE_KINDS + MORE_KINDS))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>")
    # A glance at the text spares most texts the patterns.
    found = [F.when(F.col("text").rlike(sign), F.concat(*[_spans(k, i) for i, k in kinds if k.sign == sign]))
             for sign in dict.fromkeys(k.sign for _, k in kinds)]
    return docs.withColumn(out, F.array_sort(F.concat(*[F.coalesce(spans, none) for spans in found])))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): counts and places of the personal data in its text.

    (doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans): ``spans`` lists
    ``kind:start:end`` of every span, ``base_sha256`` is the digest of that list
    for the four counted kinds. Repeated rows stay; other columns are dropped.
    """
    found = with_spans(docs.select("doc_id", "text"))
    of_kind = lambda name: F.filter("spans", lambda s: s["kind"] == name)
    counts = [F.size(of_kind(k.name)).cast("long").alias(f"n_{k.name}") for k in BASE_KINDS]
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets, as ``[EMAIL]``.

    Overlapping spans become one placeholder, named after the first. A column
    ``n_chars`` is brought up to date; the others stay as they are.
    """
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def replace(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        name = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] < done["at"], done["parts"])
                        .otherwise(F.concat(done["parts"], F.array(gap, name))).alias("parts"))

    finish = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    spans = "_".join(["spans", *docs.columns])  # unlike any of them
    clean = F.when(F.size(spans) > 0, F.aggregate(spans, start, replace, finish)).otherwise(text)
    out = with_spans(docs, spans).withColumn("text", clean).drop(spans)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in the documents of ``folder``."""
    return personal_data(read_corpus(spark, folder, "documents", "doc_id", "text"))
