"""Find secrets in texts with a trigram index in front of the regular expressions.

Each rule is a regular expression. What its matches must contain, as literal text, is
turned into a Boolean query over trigrams: every trigram of one alternative, for any of
the alternatives. An inverted index lists the documents that contain each trigram, and
only documents in the query's intersection are verified with the expression itself. A
rule without mandatory trigrams, such as a long run of hex digits, scans every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as ops
from re import _parser as patterns

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.common import free_name, read_documents, stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` is shorter than ``least`` characters
    are dropped; group 0 is the whole match."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    #: A cheaper pattern that every text with such a match also matches.
    first_look: str = ""


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    Rule("access", "AKIA[A-Z0-9]+", least=16),
    Rule("hex", "[0-9a-f]{32,}", first_look="[0-9a-f]{32}"),
)
MORE_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", "eyJ[A-Za-z0-9_-]{8,}\\.eyJ[A-Za-z0-9_-]{8,}\\.[A-Za-z0-9_-]{8,}"),
    Rule("repository_token", "gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("map_key", "AIza[A-Za-z0-9_-]{35}"),
    Rule("bearer", "[Bb]earer\\x20+[A-Za-z0-9+/_.=-]{20,}"),
)
RULES = BASE_RULES + MORE_RULES
#: Trigrams that one long tells apart.
TRIGRAMS_A_WORD = 62


def mandatory_trigrams(pattern: str) -> list[frozenset[str]] | None:
    """The alternatives of a pattern, each as the lower-case trigrams it needs.

    None if some alternative needs none, so that the index cannot help.
    """
    gap = "\0"

    def extended(begun: list[str], nodes) -> list[str]:
        """The texts so far, continued by what the nodes match; a gap for what varies."""
        for op, value in nodes:
            if op is ops.LITERAL:
                begun = [x + chr(value) for x in begun]
            elif op is ops.SUBPATTERN:
                begun = extended(begun, value[-1])
            elif op is ops.BRANCH:
                begun = [x for branch in value[1] for x in extended(begun, branch)]
            elif op is ops.IN and all(kind is ops.LITERAL for kind, _ in value):
                # Worth telling apart only where there is no whole trigram yet.
                short = [x for x in begun if len(x.rpartition(gap)[2]) < 3]
                begun = [x + gap for x in begun if x not in short] + [x + chr(c) for x in short for _, c in value]
            elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[0] > 0:
                begun = [x + gap * (value[1] > 1) for x in extended(begun, value[2])]
            elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[1] == 1:
                begun = begun + extended(begun, value[2])
            else:
                begun = [x + gap for x in begun]
            begun = list(dict.fromkeys(begun))
        return begun

    queries = {}
    for text in extended([""], patterns.parse(pattern)):
        runs = text.lower().split(gap)
        queries[frozenset(run[i : i + 3] for run in runs for i in range(len(run) - 2))] = True
    return list(queries) if all(queries) else None


def document_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Names a row in the index. Should two rows ever share a key, both are verified."""
    return F.xxhash64(F.col(id_column), F.col(text_column))


def trigram_index(docs: DataFrame, trigrams: list[str], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The inverted index: a row ``trigram`` (its number in the list), ``document``
    for each of the trigrams that a document contains in either case."""
    lower = F.lower(F.col(text_column))
    held = F.array(*[F.when(F.contains(F.col("lower"), F.lit(t)), F.lit(i)) for i, t in enumerate(trigrams)])
    found = docs.select(document_key(id_column, text_column).alias("document"), lower.alias("lower"))
    return found.select(F.explode(F.array_compact(held)).alias("trigram"), "document")


def candidates(index: DataFrame, trigrams: list[str], queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Documents in the intersection of some rule's postings, with the ``kinds`` to verify."""
    words = range(0, len(trigrams), TRIGRAMS_A_WORD)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("trigram", F.lit(TRIGRAMS_A_WORD)))
    bits = [F.bit_or(F.when(F.floor(F.col("trigram") / TRIGRAMS_A_WORD) == w // TRIGRAMS_A_WORD, bit)).alias(f"held{w}") for w in words]

    def all_held(needed: frozenset[str]) -> Column:
        tests = F.lit(True)
        for w in words:
            mask = sum(1 << (trigrams.index(t) - w) for t in needed if 0 <= trigrams.index(t) - w < TRIGRAMS_A_WORD)
            if mask:
                tests = tests & (F.col(f"held{w}").bitwiseAND(F.lit(mask).cast("long")) == mask)
        return tests

    kinds = []
    for kind, alternatives in queries.items():
        test = F.lit(False)
        for needed in alternatives:
            test = test | all_held(needed)
        kinds.append(F.when(test, F.lit(kind)))
    found = index.groupBy("document").agg(*bits).na.fill(0).select("document", F.array_compact(F.array(*kinds)).alias("kinds"))
    return found.where(F.size("kinds") > 0)


def rule_spans(text: Column, rule: Rule, place: int) -> Column:
    """The rule's matches as structs of start, place in the rule list, end and kind.

    Positions count code points from 0; the end is exclusive. Matches are the
    leftmost ones that don't overlap: each is taken with the text since the last one.
    """
    between = F.lit(f"\\G((?s:.*?))({rule.pattern})")
    gaps = F.regexp_extract_all(text, between, F.lit(1))
    matches = F.regexp_extract_all(text, between, F.lit(2))
    values = F.regexp_extract_all(text, between, F.lit(rule.group + 2))
    lengths = F.transform(
        F.arrays_zip(gaps.alias("gap"), matches.alias("match"), values.alias("value")),
        lambda x: F.struct(*[F.length(x[c]).alias(c) for c in ("gap", "match", "value")]),
    )
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string,value:int>>")
    spans = F.aggregate(
        lengths,
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda s, x: F.struct(
            (s["at"] + x["gap"] + x["match"]).alias("at"),
            F.array_append(
                s["spans"],
                F.struct(
                    (s["at"] + x["gap"]).alias("start"), F.lit(place).alias("place"),
                    (s["at"] + x["gap"] + x["match"]).alias("end"), F.lit(rule.kind).alias("kind"), x["value"].alias("value"),
                ),
            ).alias("spans"),
        ),
        lambda s: s["spans"],
    )
    long_enough = F.filter(spans, lambda x: x["value"] >= rule.least)
    return F.transform(long_enough, lambda x: F.struct(x["start"], x["place"], x["end"], x["kind"]))


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with ``secrets``: spans by start, then in the order of the rules.

    A null text has none; repeated rows each get theirs. An existing column
    ``secrets`` is replaced.
    """
    queries = {r.kind: mandatory_trigrams(r.pattern) for r in rules}
    indexed = {kind: q for kind, q in queries.items() if q}
    trigrams = sorted({t for q in indexed.values() for needed in q for t in needed})
    docs = docs.drop("secrets")
    to_verify = stored(candidates(trigram_index(docs, trigrams, id_column, text_column), trigrams, indexed), "secret-candidates")
    text = F.col(text_column)
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")
    found = []
    for place, rule in enumerate(rules):
        if rule.kind in indexed:
            verify = F.array_contains("_kinds", rule.kind)
        else:
            verify = text.rlike(rule.first_look or rule.pattern)
        found.append(F.when(verify, rule_spans(text, rule, place)).otherwise(none))
    keyed = docs.withColumn("_document", document_key(id_column, text_column))
    joined = keyed.join(to_verify.toDF("_document", "_kinds"), "_document", "left")
    return joined.select(*docs.columns, F.sort_array(F.concat(*found)).alias("secrets"))


def redact_secrets(docs: DataFrame, text_column: str = "text", placeholder: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in the text replaced; overlapping ones go together.

    Null texts stay null, and all other columns stay as they are.
    """
    text = F.col(text_column)
    aside = free_name("secrets", docs.columns)
    found = find_secrets(docs.withColumnRenamed("secrets", aside), text_column=text_column)
    cleaned = F.aggregate(
        "secrets",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda s, x: F.struct(
            F.greatest(s["at"], x["end"]).alias("at"),
            F.when(x["start"] < s["at"], s["text"])
            .otherwise(F.concat(s["text"], F.substr(text, s["at"] + 1, x["start"] - s["at"]), F.lit(placeholder)))
            .alias("text"),
        ),
        lambda s: F.concat(s["text"], F.substr(text, s["at"] + 1)),
    )
    cleaned = F.when(F.size("secrets") > 0, cleaned).otherwise(text)
    cleaned = found.withColumn(text_column, cleaned).drop("secrets")
    return cleaned.withColumnRenamed(aside, "secrets").select(*docs.columns)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    parts = F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string")))
    return F.array_join(parts, ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(read_documents(spark, folder).select("doc_id", "text"))
    base = F.filter("secrets", lambda x: x["place"] < len(BASE_RULES))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(rule.kind) for rule in BASE_RULES]
    return found.select(
        "doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans")
    )
