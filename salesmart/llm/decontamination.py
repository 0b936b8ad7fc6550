"""Finding benchmark questions inside documents, re-parameterised ones included.

Texts become templates: lower-case words, with typed placeholders for numbers,
quantities (a number with its unit) and names. Windows of template words are
joined by hash. A question asked again with other numbers or names still has the
same windows, and its slots are consistent: each value of the question stands for
one value in the document. A window with fewer than two ordinary words says
nothing once its values are gone, so it is joined word for word. Only DataFrame functions run, and the documents are
read once without moving their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import bound, materialized, read_corpus, without_ids

WINDOW_WORDS = 6
TELLING_WORDS = 4  # shorter items are everyday phrases
MIN_SHARE = 0.4

# Benchmark windows sent to every executor at most (about 100 bytes each).
BROADCAST_WINDOWS = 500_000

UNITS = ("km m cm mm miles mile metres meters feet foot inches kg g mg lb lbs oz pounds tons l ml litres liters "
         "seconds minutes minute hours hour days day weeks week months month years year dollars euros cents percent")

# Characters that hold a token together; they sort before digits and letters.
_NAME, _JOINT = "\x01", "\x02"
_NAME_PATTERN = r"\p{Lu}(?<=[\p{Ll},;] \p{Lu})\p{Ll}++"
_NUMBER_JOINT = r"(?<=[0-9])(?:[.,](?=[0-9])| ?(?=(?:" + "|".join(UNITS.split()) + r")\b))"
# ASCII, Latin-1, general and ideographic spaces, signs and punctuation.
_BETWEEN_TOKENS = r"[\x00\x03-/:-@\[-`\{-\xbf\u2000-\u206f\u3000-\u303f]+"


def tokens(text: Column) -> Column:
    """Lower-case words, numbers and quantities in order.

    A quantity holds its unit, and a capitalised word inside a sentence is
    marked as a name; both count as one token.
    """
    marked = F.lower(F.regexp_replace(text, _NAME_PATTERN, _NAME + "$0"))
    joined = F.when(text.rlike("[0-9]"), F.regexp_replace(marked, _NUMBER_JOINT, _JOINT)).otherwise(marked)
    return F.array_remove(F.split(joined, _BETWEEN_TOKENS), "")


def _is_slot(token: Column) -> Column:
    return token < ":"


def _template_word(token: Column) -> Column:
    kind = (F.when(token.startswith(_NAME), "<name>")
            .when(token.rlike("[0-9]$"), "<number>").otherwise("<quantity>"))
    return F.when(_is_slot(token), kind).otherwise(token)


def _windows(text: Column, lengths: list[int]) -> Column:
    """(key, at, slots) for the windows of each length over the template of ``text``."""
    none = F.array().cast("array<string>")

    def of(words: Column, template: Column, has_slots: Column, length: int) -> Column:
        whole = F.slice(template, 1, F.greatest(F.size(template) - (length - 1), F.lit(0)))
        plain = lambda word, at: F.xxhash64(word, *[F.get(template, at + i) for i in range(1, length)])
        copied = lambda at: F.xxhash64(F.lit(length), *[F.get(words, at + i) for i in range(length)])
        changeable = length - 2 if length >= TELLING_WORDS else 0  # slots in a window that may hold other values
        window = lambda key, at, slots: F.struct(key.alias("key"), at.alias("at"), slots.alias("slots"))
        return F.when(has_slots, F.transform(whole, lambda word, at: bound(
            F.filter(F.slice(words, at + 1, length), _is_slot), lambda slots: window(
                F.when(F.size(slots) > changeable, copied(at)).otherwise(plain(word, at)), at, slots)))
        ).otherwise(F.transform(whole, lambda word, at: window(plain(word, at), at, none)))

    return bound(tokens(text), lambda words: bound(F.exists(words, _is_slot), lambda has_slots: bound(
        F.when(has_slots, F.transform(words, _template_word)).otherwise(words),
        lambda template: F.concat(*[of(words, template, has_slots, n) for n in lengths]))))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """(doc_id, item_id, share, slots, words): documents holding at least ``min_share`` of an item.

    ``share`` is the part of the item's different windows found word for word or with consistent slots,
    ``slots`` the number of distinct values replaced by placeholders in them, ``words`` the item's length.
    Items shorter than a window are looked for whole. Null and empty texts are passed over. Repeated
    documents and items are reported once per pair of ids. Other columns are not looked at.
    """
    # Where a document has lost its capitals, names read as plain words: items are indexed that way too.
    plain = benchmark.select("item_id", F.lower("text").alias("text"))
    texts = benchmark.select("item_id", "text").union(plain).distinct().select(
        "item_id", "text", F.size(tokens(F.col("text"))).alias("words")).where("words > 0")
    length = F.least("words", F.lit(WINDOW_WORDS))
    lengths = sorted(r[0] for r in texts.select(length).distinct().collect()) or [WINDOW_WORDS]  # six at most
    windows = F.coalesce(*[F.when(length == n, _windows(F.col("text"), [n])) for n in lengths])
    # A window that an item repeats is looked for once.
    item = ["item_id", "text", "words"]
    wanted = (texts.select(*item, F.inline(windows)).groupBy(*item, "key")
              .agg(F.min(F.struct("at", "slots")).alias("first"))
              .select(*item, "key", F.col("first.at").alias("item_at"), F.col("first.slots").alias("item_slots"),
                      F.count("*").over(Window.partitionBy(*item)).alias("of")))
    wanted = materialized(wanted.drop("text").dropDuplicates(["key", "item_id", "of", "item_at"]), "benchmark-windows")
    if wanted.count() <= BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)

    found = (docs.select("doc_id", F.inline(_windows(F.col("text"), lengths))).join(wanted, "key"))
    # Windows at one distance belong to one occurrence of the item. Those copied word for word count in any case;
    # the slots of the others are checked together.
    same = F.col("item_slots") == F.col("slots")
    pairs = F.arrays_zip("item_slots", "slots")
    occurrence = found.groupBy("doc_id", "item_id", "words", "of", (F.col("at") - F.col("item_at")).alias("distance")).agg(
        F.collect_set(F.when(same, F.col("item_at"))).alias("copied"),
        F.collect_set(F.when(~same, F.col("item_at"))).alias("changed"),
        F.flatten(F.collect_set(F.when(same, pairs))).alias("copied_pairs"),
        F.array_distinct(F.flatten(F.collect_set(F.when(~same, pairs)))).alias("changed_pairs"))
    consistent = F.size(F.array_distinct("changed_pairs.item_slots")) == F.size("changed_pairs")
    counted = lambda kept, checked: F.when(consistent, F.concat(kept, checked)).otherwise(F.col(kept))
    values = F.array_distinct(counted("copied_pairs", "changed_pairs")["item_slots"])
    share = F.size(F.array_distinct(F.flatten(F.collect_set("covered")))) / F.max("of")
    return (occurrence.select("doc_id", "item_id", "words", "of", counted("copied", "changed").alias("covered"),
                              F.size(values).alias("values"))
            .where(F.size("covered") > 0).groupBy("doc_id", "item_id")
            .agg(share.alias("share"), F.max("values").alias("slots"), F.max("words").alias("words"))
            .where(F.col("share") >= min_share))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents of ``folder``."""
    return benchmark_matches(read_corpus(spark, folder, "documents", "doc_id", "text"),
                             read_corpus(spark, folder, "benchmark", "item_id", "text"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item of at least ``TELLING_WORDS`` words."""
    return without_ids(docs, benchmark_matches(docs, benchmark).where(F.col("words") >= TELLING_WORDS))
