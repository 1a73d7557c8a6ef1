"""Find credentials in texts with a trigram index.

Every rule is a regular expression. From its syntax tree follows a Boolean
query over three-character strings that each match must contain. Documents are
indexed under the trigrams that any rule asks for, the postings are
intersected per document, and a rule's expression runs only on documents that
satisfy its query. Rules without mandatory trigrams scan every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _parser as syntax

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.llm.columns import lower_ascii, regex_spans
from geomart.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    group: int = 0  # the part whose length counts
    least: int = 0  # shorter matches are dropped


# A private key goes on after its first line with headers and base64, in lines or
# joined by blanks, quotes and escaped line ends, up to its last line if it has one.
_BETWEEN = r"""(?:\\[nrt]|<br\x20?/?>|[\x09-\x0D\x20"'+\\>#*,;|])"""
_KEY_BODY = (
    rf"(?:{_BETWEEN}*+[A-Za-z]++-[A-Za-z]++:\x20?[A-Za-z0-9,-]++)*+"
    rf"(?:{_BETWEEN}*+[A-Za-z0-9+/=]{{32,}}+|(?:\r?\n|\\n)[\x20\t]*+[A-Za-z0-9+/=]++[\x20\t]*+(?![^\r\n\\-]))*+"
    r"(?:[^-]{0,100}+-----END [A-Z ]*PRIVATE KEY-----)?")

# In the order in which kinds are listed at equal starts; the first three are
# the base kinds. The length of runs is part of the expression where that gives
# the same matches.
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----" + _KEY_BODY),
    Rule("code_host_token", r"(?:ghp|gho|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("map_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment_key", r"(?:sk|rk)_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("bearer", r"(?i:authorization)\x20*:\x20*(?i:bearer)\x20+[A-Za-z0-9+/_.=-]{16,}"),
    Rule("url_login", r"[a-z]{3,10}://[A-Za-z0-9_.-]+:[^\x20\x09-\x0D/@:]{3,}@"),
)
BASE_KINDS = ("assign", "access", "hex")
_MOST_STRINGS = 64  # alternatives followed exactly before a run of text is cut


def mandatory_trigrams(pattern: str) -> list[list[frozenset[str]]]:
    """The Boolean trigram query of a regular expression: all of the outer
    lists must hold; a list holds if all trigrams of one of its sets are in the
    lower-cased text. Empty: nothing is mandatory."""
    clauses: list[list[frozenset[str]]] = []

    def cut(strings: set[str]) -> None:
        sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
        if all(sets):  # what needs more than another alternative adds nothing
            clauses.append([s for s in sets if not any(o < s for o in sets)])

    def walk(nodes, strings: set[str]) -> set[str]:
        for kind, value in nodes:
            name = str(kind)
            options: set[str] | None = None
            if name == "LITERAL":
                options = {chr(value).lower()}
            elif name == "SUBPATTERN":
                strings = walk(value[3], strings)
                continue
            elif name == "BRANCH":
                ends = [alternatives(list(branch)) for branch in value[1]]
                options = None if None in ends else set().union(*ends)
            elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value) and len(value) <= 8:
                options = {chr(v).lower() for _, v in value}
            elif name == "MAX_REPEAT" and value[:2] == (0, 1):
                inner = alternatives(list(value[2]))
                options = None if inner is None else inner | {""}
            if options is None or len(strings) * len(options) > _MOST_STRINGS:
                cut(strings)
                strings = {""} if options is None else options
            else:
                strings = {a + b for a, b in product(strings, options)}
        return strings

    def alternatives(nodes) -> set[str] | None:
        """All strings that the nodes match, if they are few and literal."""
        found = len(clauses)
        strings = walk(nodes, {""})
        exact = len(clauses) == found and all(
            str(k) in ("LITERAL", "SUBPATTERN", "BRANCH", "IN", "MAX_REPEAT") for k, _ in nodes)
        del clauses[found:]
        return strings if exact and "" not in strings else None

    cut(walk(syntax.parse(pattern), {""}))
    return clauses


def _holds(trigrams: Column, query: list[list[frozenset[str]]]) -> Column:
    """The Boolean query over the array of trigrams found in a text."""
    holds = F.lit(True)
    for clause in query:
        any_of = F.lit(False)
        for needed in clause:
            wanted = F.array(*[F.lit(t) for t in sorted(needed)])
            any_of = any_of | (F.size(F.array_except(wanted, trigrams)) == 0)
        holds = holds & any_of
    return holds


def candidates(docs: DataFrame, rules=RULES) -> DataFrame:
    """``(id, digest, rules)``: the kinds whose trigram query a text satisfies,
    from the postings of all documents' ``(id, digest, text)``."""
    queries = {r.kind: q for r in rules if (q := mandatory_trigrams(r.pattern))}
    wanted = sorted({t for q in queries.values() for clause in q for needed in clause for t in needed})
    lower = docs.select("id", "digest", lower_ascii(F.col("text")).alias("low"))
    postings = lower.select("id", "digest", F.explode(F.filter(
        F.array(*[F.lit(t) for t in wanted]), lambda t: F.contains(F.col("low"), t))).alias("trigram"))
    # A document has at most as many postings as the rules have trigrams.
    found = postings.groupBy("id", "digest").agg(F.collect_set("trigram").alias("trigrams"))
    kinds = F.array_compact(F.array(*[F.when(_holds(F.col("trigrams"), q), F.lit(kind)) for kind, q in queries.items()]))
    return found.select("id", "digest", kinds.alias("rules")).where(F.size("rules") > 0)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules=RULES) -> DataFrame:
    """All columns of ``docs`` and ``secrets``: an array of ``(start, rank, stop,
    kind)`` by start, then rank (the rule's place in the list); code points,
    end exclusive. Null and empty texts have none; repeated rows are kept."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text.alias("text"))
    keyed = keyed.withColumn("digest", F.xxhash64("text"))
    found = candidates(keyed.select("id", "digest", "text"), rules)
    joined = (keyed.alias("d").join(found.alias("c"), F.col("d.id").eqNullSafe(F.col("c.id"))
                                    & (F.col("d.digest") == F.col("c.digest")), "left")
              .select("d.row", "d.text", "c.rules"))
    none = F.array().cast("array<struct<start:int,rank:int,stop:int,kind:string>>")

    def spans(rank: int, rule: Rule) -> Column:
        hits = F.filter(regex_spans(F.col("text"), F.lit(rule.pattern), rule.group), lambda s: s["size"] >= rule.least)
        placed = F.transform(hits, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"),
                                                      s["stop"].alias("stop"), F.lit(rule.kind).alias("kind")))
        asked = F.array_contains("rules", rule.kind) if mandatory_trigrams(rule.pattern) else F.col("text").rlike(rule.pattern)
        return F.when(asked, placed).otherwise(none)

    every = F.array_sort(F.concat(*[spans(i, r) for i, r in enumerate(rules)]))
    return joined.select("row.*", every.alias("secrets"))


def redacted(text: Column, secrets: Column, mark: str = "[REDACTED]") -> Column:
    """``text`` with every found span, overlapping ones together, replaced."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.struct(F.when(s["start"] >= state["at"], F.concat(state["done"], gap, F.lit(mark))).otherwise(state["done"]).alias("done"),
                        F.greatest(state["at"], s["stop"]).alias("at"))

    end = F.aggregate(secrets, start, step, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, end).otherwise(text)


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_KINDS))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed("secrets").alias("spans"))
