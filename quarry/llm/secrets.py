"""Secrets in texts: passwords in assignments, access keys, hex keys and tokens of known services.

Most rules can only match where certain sequences of three characters occur.
These trigrams are derived from each rule's pattern as a Boolean query. An
inverted index holds, for each trigram that some rule needs, the documents with
it; intersecting its postings leaves few candidates on which the pattern itself
must run. Rules without such trigrams, such as runs of hex digits, scan every
text. All work on rows is done by DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as sre
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.frames import free_name
from quarry.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Rules in the order in which spans with the same start are listed.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
#: Published formats of private keys and of tokens that services issue.
SERVICE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + SERVICE_RULES

MOST_STRINGS = 12  # alternatives followed before a query is cut short

Query = list[list[frozenset[str]]]  # all of: any of: all of these trigrams


def _strings(op, value) -> set[str] | None:
    """Every string that a part of a pattern can match, if there are few."""
    if op is sre.LITERAL:
        return {chr(value).lower()}
    if op is sre.IN and len(value) <= MOST_STRINGS and all(o is sre.LITERAL for o, _ in value):
        return {chr(v).lower() for _, v in value}
    if op is sre.SUBPATTERN:
        return _joined(value[-1])
    if op is sre.BRANCH:
        found = [_joined(part) for part in value[1]]
        return None if None in found else set().union(*found)
    if op is sre.MAX_REPEAT and value[1] == 1:
        found = _joined(value[2])
        return None if found is None else found | ({""} if value[0] == 0 else set())
    return None


def _joined(parts) -> set[str] | None:
    strings = {""}
    for op, value in parts:
        found = _strings(op, value)
        if found is None or len(strings) * len(found) > MOST_STRINGS:
            return None
        strings = {a + b for a, b in product(strings, found)}
    return strings


def trigram_query(pattern: str) -> Query:
    """The lower-case trigrams that any text with a match must hold; empty if there are none."""
    query: Query = []
    strings = {""}

    def close() -> None:
        if all(len(s) >= 3 for s in strings):
            query.append([frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in sorted(strings)])

    for op, value in _parser.parse(pattern):
        found = _strings(op, value)
        if found and len(strings) * len(found) <= MOST_STRINGS:
            strings = {a + b for a, b in product(strings, found)}
        else:
            close()
            strings = found or {""}
    close()
    return query


def trigram_postings(texts: DataFrame, grams: list[str]) -> DataFrame:
    """The inverted index: one row for each of ``grams`` and each row of ``texts`` (key, text) that holds it."""
    lower = F.lower("text")
    held = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(g)), F.lit(g)) for g in grams]))
    return texts.select("key", lower.alias("lower")).select("key", F.explode(held).alias("gram"))


def _satisfied(query: Query, grams: Column) -> Column:
    every = [reduce(Column.__or__, [reduce(Column.__and__, [F.array_contains(grams, g) for g in sorted(option)])
                                    for option in clause]) for clause in query]
    return reduce(Column.__and__, every)


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """All matches of a rule in one text, placed by adding up the lengths of matches and gaps."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("group"))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"))
        kept = F.char_length(part["group"]) >= rule.least
        return F.struct(end.alias("at"), F.when(kept, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    quick = rule.pattern[:-1] + f"{{{rule.least},}}" if rule.group == 0 and rule.pattern[-1] == "+" \
        and rule.pattern[0] == "[" else rule.pattern
    return F.when(text.rlike(quick), found).otherwise(none)


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 rules: tuple[Rule, ...] = RULES, name: str = "secrets") -> DataFrame:
    """``docs`` with ``secrets``: the spans that rules match, by start, then in the order of the rules.

    Each span has start, order (of its rule), end and kind; places count code
    points from 0, and the end is exclusive. Matches of one rule don't overlap;
    those of different rules may. NULL and empty texts have an empty list. A
    column called ``name`` is replaced.
    """
    docs = docs.drop(name)
    key, found = free_name(docs, "row_key"), free_name(docs, "found_grams")
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    grams = sorted({g for query in queries.values() for clause in query for option in clause for g in option})
    keyed = docs.withColumn(key, F.xxhash64(id_column, text_column))
    if grams:
        postings = trigram_postings(keyed.select(F.col(key).alias("key"), F.col(text_column).alias("text")), grams)
        held = postings.groupBy("key").agg(F.collect_set("gram").alias("grams"))
        candidates = held.filter(reduce(Column.__or__, [_satisfied(q, F.col("grams")) for q in queries.values() if q]))
        keyed = keyed.join(candidates.select(F.col("key").alias(key), F.col("grams").alias(found)), key, "left")
    else:
        keyed = keyed.withColumn(found, F.lit(None).cast("array<string>"))
    text = F.coalesce(F.col(text_column), F.lit(""))
    spans = []
    for order, rule in enumerate(rules):
        every = _spans(text, rule, order)
        spans.append(F.when(F.col(found).isNotNull() & _satisfied(queries[rule.kind], F.col(found)), every)
                     if queries[rule.kind] else every)
    return keyed.withColumn(name, F.array_sort(F.flatten(F.array_compact(F.array(*spans))))).drop(key, found)


def redact_secrets(docs: DataFrame, text_column: str = "text", spans_column: str = "secrets",
                   mark: str = "[removed]") -> DataFrame:
    """``docs`` with ``mark`` in the place of each span; spans that overlap share one mark."""
    text = F.col(text_column)

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.when(span["start"] < state["at"], state["out"])
                        .otherwise(F.concat(state["out"], gap, F.lit(mark))).alias("out"),
                        F.greatest(state["at"], span["end"]).alias("at"))

    cut = F.aggregate(spans_column, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), step,
                      lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    return docs.withColumn(text_column, F.when(F.size(spans_column) > 0, cut).otherwise(text))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their spans, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    base = F.filter("secrets", lambda s: s["order"] < len(BASE_RULES))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}")
              for rule in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
