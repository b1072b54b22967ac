"""Fingerprints of texts that add up over their paragraphs.

Every paragraph (a line of the text) is hashed into a wide vector, and a
text's fingerprint is the sum of its paragraphs' vectors modulo 2^32.  The
order of paragraphs therefore does not matter, and inserting or deleting one
adds or subtracts its vector without reading the others again.

The first ``EXACT`` numbers are hashes of whole paragraphs: texts agree in
them when they have the same paragraphs equally often.  The rest describe the
runs of ``RUN_WORDS`` words in a paragraph: how many there are, then for each
of ``LIKE`` hash bits how many runs have it set.  Less half of the number of
runs, these counts are a random projection of the text's runs, and the angle
between two of them tells how much two texts share.

All work is done by built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.staging import Staging
from candlewick.operators.positions import ordered_positions

EXACT = 4
LIKE = 64
RUN_WORDS = 3
_MODULUS = 1 << 32
# A 64-bit sum holds two counts of 32 bits; no text has enough words to fill one.
_TWO_BITS = (1 << 32) + 1


def fingerprints(texts: DataFrame, keys: list[str], text_column: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint``, an array of numbers, for every row of ``texts``.

    ``keys`` must tell all rows apart and may name further columns to keep.  A
    null text counts as empty; an empty text has one paragraph, which is empty.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    lines = texts.select(*keys, F.explode(F.split(text, "\n", -1)).alias("_line"))
    words = lines.select(*keys, "_line", F.split("_line", r"[\x09-\x0D\x20]+", -1).alias("_words"))
    # The run that starts at each word; the last ones are shorter.
    shifted = [F.slice("_words", k + 1, F.greatest(F.size("_words") - k, F.lit(0))).alias(f"w{k}") for k in range(RUN_WORDS)]
    runs = words.select(*keys, "_line", F.posexplode(F.arrays_zip(*shifted)).alias("_at", "_run"))
    run = [F.col("_run")[f"w{k}"] for k in range(RUN_WORDS)]
    worded = (run[0] != "") | run[1].isNotNull()
    hashed = runs.select(
        *keys,
        worded.cast("long").alias("_runs"),
        *(F.when(F.col("_at") == 0, F.xxhash64(F.lit(k), "_line")).otherwise(0).alias(f"_exact{k}") for k in range(EXACT)),
        F.when(worded, F.xxhash64(*run)).otherwise(0).alias("_like"),
    )
    sums = [F.sum(F.col(f"_exact{k}").bitwiseAND(F.lit(_MODULUS - 1))) for k in range(EXACT)]
    pairs = [F.sum(F.shiftrightunsigned("_like", bit).bitwiseAND(F.lit(_TWO_BITS))) for bit in range(LIKE // 2)]
    summed = hashed.groupBy(*keys).agg(F.array(*sums, F.sum("_runs")).alias("_sums"), F.array(*pairs).alias("_pairs"))
    whole = F.concat("_sums", "_pairs", F.transform("_pairs", lambda x: F.shiftrightunsigned(x, 32)))
    return summed.select(*keys, _modulo(whole).alias("fingerprint"))


def _modulo(numbers: Column) -> Column:
    return F.transform(numbers, lambda x: x.bitwiseAND(F.lit(_MODULUS - 1)))


def with_paragraphs(fingerprint: Column, inserted: Column) -> Column:
    """Fingerprint of a text after inserting the paragraphs that ``inserted`` is the fingerprint of."""
    return _modulo(F.zip_with(fingerprint, inserted, lambda a, b: a + b))


def without_paragraphs(fingerprint: Column, deleted: Column) -> Column:
    """Fingerprint of a text after deleting the paragraphs that ``deleted`` is the fingerprint of."""
    return _modulo(F.zip_with(fingerprint, deleted, lambda a, b: a - b))


def written(fingerprint: Column) -> Column:
    """The numbers of a fingerprint in hexadecimal, eight digits each."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """From 0 (nothing in common) to 1 (the same paragraphs), about the share of runs that two texts have in common.

    Unrelated texts stay below 0.3 or so; the estimate has an error of about ``LIKE ** -0.5``.
    """
    same = F.slice(a, 1, EXACT) == F.slice(b, 1, EXACT)

    def product(x: Column, y: Column) -> Column:
        pairs = F.zip_with(
            F.slice(x, EXACT + 2, LIKE), F.slice(y, EXACT + 2, LIKE),
            lambda p, q: (2 * p - x[EXACT]).cast("double") * (2 * q - y[EXACT]),
        )
        return F.aggregate(pairs, F.lit(0.0), lambda total, p: total + p)

    cosine = F.try_divide(product(a, b), F.sqrt(product(a, a)) * F.sqrt(product(b, b)))
    return F.when(same, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(cosine, F.lit(0.0)))))


def compare_with_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How fingerprints tell a text from an edited version of it and from another text.

    The next text is that of the next smaller id (after the smallest, of the
    greatest).  The edited text ends in the first half of the next one instead
    of its own second half.  One row per document: id, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the
    likeness of its fingerprint to the two others, ``near_edited`` and
    ``near_next``.  Null texts count as empty, a missing id comes after all others.  Rows that
    are equal in id and text count as one document and get equal answers.
    """
    staging = Staging(docs.sparkSession, "fingerprints")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    # One text column, null ids included, by which tables are dealt once and then meet without another shuffle.
    key = F.concat_ws(":", F.xxhash64(text), F.col(id_column).cast("string")).alias("key")
    texts = docs.select(F.col(id_column).alias("id"), key, text.alias("text"))
    keys = staging.keep(texts.select("id", "key", F.length("text").alias("n_chars")).distinct(), "keys")
    placed = ordered_positions(keys, [F.desc("id"), F.asc("key")], lambda df: staging.keep(df, "ranges"))
    placed = staging.keep(placed, "placed")
    before = placed.select(
        ((F.col("pos") + 1) % F.greatest(F.lit(1), F.lit(placed.count()))).alias("pos"),
        F.col("key").alias("before"),
        F.expr("cast(n_chars div 2 as int)").alias("wanted"),
    )
    order = staging.keep(placed.join(before, "pos").select("key", "before", "wanted"), "order")

    own = texts.groupBy("key").agg(F.first("text").alias("text"))
    # Each text sends as much of its beginning as the document before it needs.
    heads = own.join(order, "key").select(
        F.col("before").alias("key"), F.col("key").alias("next"), F.expr("substring(text, 1, wanted)").alias("head")
    )
    kept = F.expr("substring(text, 1, length(text) - length(text) div 2)")
    versions = own.join(heads, "key").withColumn("edited", F.concat(kept, "head")).select(
        "key", "next",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.posexplode(F.array("text", "edited")).alias("version", "text"),
    )
    about = ["key", "next", "n_chars", "edited_sha256"]
    prints = fingerprints(versions, [*about, "version"]).groupBy(*about).agg(
        F.array_sort(F.collect_list(F.struct("version", "fingerprint")))["fingerprint"].alias("prints")
    )
    prints = staging.keep(prints, "fingerprints")
    following = prints.select(F.col("key").alias("next"), F.col("prints")[0].alias("next_print"))
    compared = prints.join(following, "next").join(texts.select("id", "key"), "key")
    own_print, edited_print = F.col("prints")[0], F.col("prints")[1]
    return compared.select(
        F.col("id").alias(id_column),
        "n_chars",
        "edited_sha256",
        written(own_print).alias("fingerprint"),
        written(edited_print).alias("edited_fingerprint"),
        likeness(own_print, edited_print).alias("near_edited"),
        likeness(own_print, F.col("next_print")).alias("near_next"),
    )
