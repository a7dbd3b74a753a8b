"""Language identification from text, markup and address together.

Byte sequences and words give the likelihood of a text under each language,
and under none of them. Declared languages are often wrong and hosts often
write in one language; how far each can be believed is counted over all rows:

* how often rows of each language carry each declared language, and
* which languages a host has. Few rows say little, so a host's shares lean on
  those of its domain, these on those of the address suffix, and these on all rows.

Bayes' rule joins them. Each host, domain and suffix has counts of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.frames import prepare, stored
from quarry.llm.words import hash_runs, hash_words, row_blocks, split_words
from quarry.sources.tables import read_table

NONE = "und"  # no known language
BITS = 16
LEVELS = ("suffix", "domain", "host")
TABLE = 1 << 14  # entries of the table of declared languages
FEW_HOSTS = 50_000  # so many hosts are broadcast with their counts
OFTEN = 0.001  # a host with this share of the rows is broadcast in any case
LEAN = 5.0  # rows that the level above counts for
INDEPENDENT = 0.2  # neighbouring byte sequences overlap, so each counts for less


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of n-gram buckets, a column for each language; the last is for no language."""

    languages: tuple[str, ...]
    weights: np.ndarray


def _grams(data: np.ndarray, offsets: np.ndarray):
    """Buckets of words and byte trigrams, and each row's first and last place among them."""
    starts, ends, bounds = split_words(data, offsets)
    yield (hash_words(data, starts, ends) >> np.uint64(64 - BITS)).astype(np.int64), bounds[:-1], bounds[1:]
    trigrams = (hash_runs(data.astype(np.uint64), 3, seed=61) >> np.uint64(64 - BITS)).astype(np.int64)
    last = np.maximum(offsets[1:] - 2, offsets[:-1])
    yield trigrams, np.minimum(offsets[:-1], len(trigrams)), np.minimum(last, len(trigrams))


def _letters(text: str | Column) -> Column:
    """Lower-case text without ASCII signs and digits, which belong to no language."""
    return F.translate(F.lower(text), "0123456789!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~", " ")


def _count_grams(table: pa.Table) -> pa.Table:
    """Counts of all buckets in the texts of one language."""
    counts = np.zeros((2, 1 << BITS), np.float32)
    for chunk in table["text"].chunks:
        for _, data, offsets in row_blocks(chunk):
            for kind, (buckets, _, _) in enumerate(_grams(data, offsets)):
                counts[kind] += np.bincount(buckets, minlength=1 << BITS)
    return pa.table({"lang": table["lang"].slice(0, 1), "counts": pa.array([counts.tobytes()], pa.binary())})


def fit_language_model(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
                       sample_rows: int = 2000) -> LanguageModel:
    """Count n-grams in at most ``sample_rows`` texts of each language, those of the smallest hashes.

    Every language that occurs is learned, however rare it is. A declared value
    names a language as language tags do: its first part has two or three
    letters, as in ``en`` or ``pt-BR``. Other values, and rows with a NULL text,
    take no part. So the model has half a megabyte for each language code in
    use, whatever else was declared. Repeated texts count once. The sample is
    chosen by hash; only the texts that are in it leave their tasks.
    The column for no language gives every bucket the same probability.
    """
    prepare(labelled.sparkSession)
    code = F.lower(F.regexp_extract(F.col(language_column), "^([A-Za-z]{2,3})([-_].*)?$", 1))
    rows = labelled.select(_letters(F.col(text_column)).alias("text"), F.when(~code.isin("", NONE), code).alias("lang")).dropna()
    rows = rows.withColumn("hash", F.xxhash64("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = rows.select("lang", "hash").distinct().withColumn("place", place).filter(F.col("place") <= sample_rows)
    sample = rows.join(F.broadcast(chosen.select("lang", "hash")), ["lang", "hash"]).groupBy("lang", "hash").agg(F.min("text").alias("text"))
    found = sorted(sample.select("lang", "text").groupBy("lang").applyInArrow(_count_grams, "lang string, counts binary").collect())
    counts = np.full((2, 1 << BITS, len(found) + 1), 0.5)
    for i, row in enumerate(found):
        counts[:, :, i] += np.frombuffer(row["counts"], np.float32).reshape(2, -1)
    counts /= counts.sum(axis=1, keepdims=True)
    return LanguageModel(tuple(row["lang"] for row in found), np.log(counts, out=counts).astype(np.float32))


def _likelihoods(column: pa.Array, model: LanguageModel) -> np.ndarray:
    """Log-likelihood of each row's text under each language."""
    out = np.zeros((len(column), len(model.languages) + 1))
    for row, data, offsets in row_blocks(column, 1 << 20):
        for kind, (buckets, first, last) in enumerate(_grams(data, offsets)):
            for i in range(out.shape[1]):
                sums = np.concatenate([[0.0], np.cumsum(model.weights[kind, buckets, i], dtype=np.float64)])
                out[row:row + len(first), i] += INDEPENDENT * (sums[last] - sums[first])
    return out


def _shares(log_odds: np.ndarray) -> np.ndarray:
    odds = np.exp(log_odds - log_odds.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), pa.array(rows.reshape(-1)))


def _lean(counts: np.ndarray, above: np.ndarray) -> np.ndarray:
    return (counts + LEAN * above) / (counts.sum(axis=1, keepdims=True) + LEAN)


def _decide(declared: pa.Array, likelihoods: pa.Array, seen: pa.Array, model: LanguageModel, tables: dict) -> pa.Array:
    """Language and confidence of each row, from all evidence."""
    names = np.array([*model.languages, NONE])
    width = len(names)
    likelihoods = likelihoods.flatten().to_numpy().reshape(-1, width)
    own = _shares(likelihoods)  # what this row itself has added to the counts
    counts = tables["all"] - own
    prior = np.maximum(counts, 0) + 1
    prior /= prior.sum(axis=1, keepdims=True)
    levels = np.full((len(own), len(LEVELS), width), np.nan)
    levels[seen.is_valid().to_numpy(zero_copy_only=False)] = seen.drop_null().flatten().to_numpy().reshape(-1, len(LEVELS), width)
    for level in range(len(LEVELS)):
        found = levels[:, level]
        prior = np.where(np.isnan(found), prior, _lean(np.maximum(found - own, 0), prior))
    said = np.maximum(tables["declared"][declared.fill_null(0).to_numpy()] - own, 0) + 0.5
    said = np.log(said / (np.maximum(counts, 0) + 0.5 * TABLE))
    said[~declared.is_valid().to_numpy(zero_copy_only=False)] = 0
    shares = _shares(likelihoods + np.log(prior) + said)
    best = shares.argmax(axis=1)
    silent = likelihoods[:, 0] == 0  # no letters at all
    return pa.StructArray.from_arrays(
        [pa.array(np.where(silent, NONE, names[best]).tolist(), pa.string()),
         pa.array(np.where(silent, 1.0, shares[np.arange(len(best)), best]), pa.float64())], ["language", "confidence"])


def _host_counts(counted: DataFrame, sums: Column, width: int) -> DataFrame:
    """(host, n, seen): the rows of each host, and the counts of its suffix, domain and own, one after the other."""
    hosts = stored(counted.filter("host is not null").groupBy("host", "domain", "suffix").agg(F.sum("n").alias("n"), sums))
    domains = hosts.groupBy("domain", "suffix").agg(sums)
    suffixes = domains.groupBy("suffix").agg(sums)
    found = (hosts.withColumnRenamed("by_text", "of_host")
             .join(domains.select("domain", F.col("by_text").alias("of_domain")), "domain", "left")
             .join(suffixes.select("suffix", F.col("by_text").alias("of_suffix")), "suffix", "left"))
    unknown = F.array_repeat(F.lit(float("nan")), width)
    return stored(found.select("host", "n", F.concat(*[F.coalesce(f"of_{level}", unknown) for level in LEVELS]).alias("seen")))


def _with_host_counts(rows: DataFrame, hosts: DataFrame, host: str, seen: str, few: bool, n_rows: int) -> DataFrame:
    """``rows`` with the counts of their host. Frequent hosts are broadcast, so none fills a task of the join."""
    columns = [F.col(c) for c in rows.columns]
    often = hosts if few else hosts.filter(F.col("n") >= OFTEN * n_rows)
    rows = rows.join(F.broadcast(often.select(F.col("host").alias("often_host"), F.col("seen").alias("often_seen"))),
                     F.col(host) == F.col("often_host"), "left")
    if few:
        return rows.select(*columns, F.col("often_seen").alias(seen))
    # Rows that need no more counts are spread over the tasks by a number that no host has.
    done = F.col("often_seen").isNotNull() | F.col(host).isNull()
    rows = rows.withColumns({"rare_key": F.when(~done, F.col(host)).otherwise(""),
                             "rare_spread": F.when(done, F.pmod(F.xxhash64("by_text"), F.lit(10_000)) + 1).otherwise(F.lit(0))})
    rare = hosts.filter(F.col("n") < OFTEN * n_rows).select(
        F.col("host").alias("rare_host"), F.lit(0).cast("long").alias("rare_zero"), F.col("seen").alias("rare_seen"))
    rows = rows.join(rare, (F.col("rare_key") == F.col("rare_host")) & (F.col("rare_spread") == F.col("rare_zero")), "left")
    return rows.select(*columns, F.coalesce("often_seen", "rare_seen").alias(seen))


def identify_languages(rows: DataFrame, model: LanguageModel, text: Column, declared: Column, host: Column,
                       keep: list[str] | None = None) -> DataFrame:
    """``rows`` with ``language`` and ``confidence``, the probability of that language.

    ``text``, ``declared`` and ``host`` say where the evidence is; NULL is none.
    Texts without letters, and those likelier under no language than under any,
    are ``und``. Columns named ``language`` or ``confidence`` are replaced.
    Of the columns of ``rows``, those in ``keep`` are returned, or all.
    """
    prepare(rows.sparkSession)
    context = rows.sparkSession.sparkContext
    labels = F.split(F.lower(host), r"\.")
    said = F.lower(F.regexp_extract(declared, "^[A-Za-z]+", 0))
    said = F.when(said != "", F.pmod(F.xxhash64(said), F.lit(TABLE)).cast("int"))
    keys = {"suffix": F.element_at(labels, -1), "host": F.lower(host),
            "domain": F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".")}
    keys = {name: F.when(c != "", c) for name, c in keys.items()}
    shared = context.broadcast(model)
    width = len(model.languages) + 1

    def likelihoods(texts: pa.Array) -> pa.Array:
        return _lists(_likelihoods(texts, shared.value))

    def shares(texts: pa.Array) -> pa.Array:
        return _lists(_shares(_likelihoods(texts, shared.value)))

    sums = F.array(*[F.coalesce(F.sum(F.col("by_text")[i]), F.lit(0.0)) for i in range(width)]).alias("by_text")
    first = rows.select(said.alias("declared"), *[c.alias(name) for name, c in keys.items()],
                        F.arrow_udf(shares, "array<double>")(_letters(text)).alias("by_text"))
    counted = stored(first.groupBy("declared", *keys).agg(F.count("*").alias("n"), sums))
    tables = {"all": np.zeros(width), "declared": np.zeros((TABLE, width))}
    for row in counted.groupBy("declared").agg(sums).toLocalIterator():
        tables["all"] += row["by_text"]
        if row["declared"] is not None:
            tables["declared"][row["declared"]] = row["by_text"]
    counts = context.broadcast(tables)

    def decide(declared: pa.Array, likelihoods: pa.Array, seen: pa.Array) -> pa.Array:
        return _decide(declared, likelihoods, seen, shared.value, counts.value)

    def read_and_decide(declared: pa.Array, texts: pa.Array, seen: pa.Array) -> pa.Array:
        return decide(declared, likelihoods(texts), seen)

    hosts = _host_counts(counted, sums, width)
    n_hosts, n_rows = hosts.agg(F.count("*"), F.sum("n")).first()
    # Few hosts are broadcast, so texts are read after that join, and a task needs one Python worker and one queue of rows
    # instead of two. Many hosts need a shuffle, through which the likelihoods go instead of the texts.
    few = n_hosts <= FEW_HOSTS
    evidence = _letters(text) if few else F.arrow_udf(likelihoods, "array<double>")(_letters(text))

    # Names by place, so that no column of the rows meets one of the counts.
    kept = {c: f"column_{i}" for i, c in enumerate(rows.columns if keep is None else keep) if c.lower() not in ("language", "confidence")}
    measured = rows.select(*[F.col(c).alias(name) for c, name in kept.items()], keys["host"].alias("host"), said.alias("declared"),
                           evidence.alias("by_text"))
    found = _with_host_counts(measured, hosts, "host", "seen", few, n_rows)
    found = found.withColumn("found", F.arrow_udf(read_and_decide if few else decide, "struct<language:string,confidence:double>")("declared", "by_text", "seen"))
    return found.select(*[F.col(name).alias(c) for c, name in kept.items()], "found.language", "found.confidence")


def page_text(html: Column) -> Column:
    """The text of a page without scripts, styles, navigation, comments and tags."""
    return F.regexp_replace(html, r"(?is)<(script|style|nav)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")


def page_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, from its text, its ``lang`` attribute and its address."""
    model = fit_language_model(read_table(spark, folder, "documents"))
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    declared = F.regexp_extract("html", r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z-]+)", 1)
    host = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    pages = pages.select("page_id", "html", declared.alias("declared"), host.alias("host"))
    return identify_languages(pages, model, page_text(F.col("html")), F.col("declared"), F.col("host"),
                              keep=["page_id", "declared", "host"])
