"""Passwords, keys and tokens in texts, found through a trigram index.

Each rule is a regular expression. From its parse follows which trigrams any
match must contain, as a Boolean query: every clause asks for all trigrams of
one of its alternatives. An inverted index lists, for each trigram that some
query names, the rows that have it. Intersecting its lists leaves few candidates,
and only these are searched with the expression itself. A rule without mandatory
trigrams, such as one for long hexadecimal numbers, is searched for everywhere.
All work runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import product
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.texts import stored
from ledgerlens.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` are secrets where ``group`` has ``least``
    characters or more. Matches do not overlap, shorter ones included."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Secrets that are counted by kind.
COUNTED_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Further formats that services document for their keys.
SERVICE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]+-----END [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("url_password", r"://[^\s/:@]+:[^\s/:@]+@"),
)

#: Strings that a part of an expression may stand for, before it counts as open.
MOST_STRINGS = 64
#: Matches of a text whose places are added up at a time.
PLACES = 1000

#: One set of trigrams per alternative.
Clause = frozenset[frozenset[str]]


def _strings(op, argument) -> set[str] | None:
    """All strings that a part of an expression matches, None if too many."""
    name = str(op)
    if name == "LITERAL":
        return {chr(argument)}
    if name == "IN":
        found = set()
        for kind, value in argument:
            if str(kind) != "LITERAL":
                return None
            found.add(chr(value))
        return found
    if name == "SUBPATTERN":
        return _joined(argument[-1])
    if name == "BRANCH":
        branches = [_joined(branch) for branch in argument[1]]
        return None if None in branches else set().union(*branches)
    if name == "MAX_REPEAT" and argument[1] <= 4:
        once = _joined(argument[2])
        if once is None or len(once) ** argument[1] > MOST_STRINGS:
            return None
        return {"".join(parts) for times in range(argument[0], argument[1] + 1) for parts in product(once, repeat=times)}
    return None


def _joined(items: Iterable) -> set[str] | None:
    found = {""}
    for item in items:
        more = _strings(*item)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def _clauses(items: Iterable) -> list[Clause]:
    clauses, run = [], {""}

    def close(strings: set[str]) -> None:
        if min(map(len, strings)) >= 3:
            options = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in map(str.lower, strings)}
            clauses.append(frozenset(o for o in options if not any(other < o for other in options)))

    for op, argument in items:
        strings = _strings(op, argument)
        if strings is not None and len(run) * len(strings) <= MOST_STRINGS:
            run = {a + b for a in run for b in strings}
            continue
        close(run)
        run = {""}
        name = str(op)
        if strings is not None:
            run = strings
        elif name == "SUBPATTERN" or (name == "MAX_REPEAT" and argument[0] > 0):
            clauses += _clauses(argument[-1])
        elif name == "BRANCH":
            branches = [_clauses(branch) for branch in argument[1]]
            if all(branches):  # whichever branch matches, its first clause holds
                clauses.append(frozenset().union(*[branch[0] for branch in branches]))
    close(run)
    return clauses


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses that hold for the lower-case trigrams of every text in which
    ``pattern`` matches; none if any text may match."""
    return _clauses(regex_parser.parse(pattern))


def _with_row(docs: DataFrame) -> DataFrame:
    """doc_id, text (null as empty) and row, a number that only copies share."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.withColumn("row", F.xxhash64("doc_id", "text"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def trigram_index(docs: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """The inverted index: trigram and row for every row whose text contains the
    trigram, upper and lower case alike, sorted by trigram."""
    wanted = F.array(*map(F.lit, sorted(trigrams))).cast("array<string>")
    held = _once(F.lower("text"), lambda text: F.filter(wanted, lambda t: F.contains(text, t)))
    return _with_row(docs).select(F.explode(held).alias("trigram"), "row").distinct()


def candidates(index: DataFrame, queries: dict[str, list[Clause]]) -> DataFrame:
    """row and kinds: the rules whose query the row's trigrams fulfil."""

    def fulfilled(clauses: list[Clause]) -> Column:
        def option(trigrams: frozenset[str]) -> Column:
            return F.size(F.array_intersect("held", F.array(*map(F.lit, sorted(trigrams))))) == len(trigrams)

        holds = F.lit(True)
        for clause in clauses:
            any_of = F.lit(False)
            for trigrams in sorted(clause, key=sorted):
                any_of = any_of | option(trigrams)
            holds = holds & any_of
        return holds

    named = {trigram for clauses in queries.values() for clause in clauses for option in clause for trigram in option}
    lists = index.where(F.col("trigram").isin(*named)) if named else index.where("false")
    rows = lists.groupBy("row").agg(F.collect_set("trigram").alias("held"))
    kinds = F.array_compact(F.array(*[F.when(fulfilled(clauses), F.lit(kind)) for kind, clauses in queries.items()]))
    return rows.select("row", kinds.cast("array<string>").alias("kinds")).where(F.size("kinds") > 0)


SPANS = "array<struct<start:long,rule:int,stop:long,kind:string>>"


def _spans(rule: Rule, number: int) -> Column:
    """Places of the rule's secrets in the column text, in code points."""
    pattern = F.lit(rule.pattern)

    def lengths(parts: Column) -> Column:
        return F.transform(parts, lambda part: F.char_length(part).cast("long"))

    between = lengths(F.split("text", rule.pattern, -1))  # the text before, between and after the matches
    steps = F.arrays_zip(
        between.alias("gap"),
        lengths(F.regexp_extract_all("text", pattern, F.lit(0))).alias("size"),
        lengths(F.regexp_extract_all("text", pattern, F.lit(rule.group))).alias("secret"),
    )
    none = F.array().cast(SPANS)

    def add(so_far: Column, step: Column) -> Column:
        start = so_far["at"] + step["gap"]
        stop = start + F.coalesce(step["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("rule"), stop.alias("stop"), F.lit(rule.kind).alias("kind"))
        spans = F.when(step["secret"] >= rule.least, F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"])
        return F.struct(stop.alias("at"), spans.alias("spans"))

    def add_some(so_far: Column, some: Column) -> Column:
        """Append the spans of the next steps. An array grows by copying, so
        that one array for all would take quadratic time."""
        start = F.struct(so_far["at"].alias("at"), none.alias("spans"))
        appended = _once(
            F.aggregate(some, start, add),
            lambda end: F.struct(end["at"].alias("at"), F.concat(so_far["spans"], F.array(end["spans"])).alias("spans")),
        )
        return appended

    def summed(steps: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(steps), F.lit(PLACES))
        start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPANS}>").alias("spans"))
        parts = F.transform(firsts, lambda first: F.slice(steps, first, PLACES))
        return F.flatten(F.aggregate(parts, start, add_some, lambda end: end["spans"]))

    return F.when(F.col("text").rlike(rule.pattern), _once(steps, summed)).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = COUNTED_RULES + SERVICE_RULES) -> DataFrame:
    """doc_id, text and for each rule a column named by its kind: the start and
    stop (exclusive) of its secrets in code points, with the rule's number and
    kind. Null texts count as empty, rows with equal or no doc_id are searched
    one by one, and other columns are ignored."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: clauses for kind, clauses in queries.items() if clauses}
    named = {trigram for clauses in indexed.values() for clause in clauses for option in clause for trigram in option}
    index = stored(trigram_index(docs, named), "trigrams")
    likely = stored(candidates(index, indexed), "candidates")
    rows = _with_row(docs).join(likely, "row", "left")
    found = []
    for number, rule in enumerate(rules):
        spans = _spans(rule, number)
        if rule.kind in indexed:
            spans = F.when(F.array_contains("kinds", rule.kind), spans).otherwise(F.array().cast(SPANS))
        found.append(spans.alias(rule.kind))
    return rows.select("doc_id", "text", *found)


def _listed(*kinds: str) -> Column:
    """``kind:start:stop`` of all spans by start, then by rule, with commas."""
    spans = F.array_sort(F.concat(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of all documents: how many are assigned values (n_assign), access
    keys (n_access) and long hexadecimal numbers (n_hex), the digest of these
    spans (base_sha256) and the list of all spans."""
    counted, every = [[rule.kind for rule in rules] for rules in (COUNTED_RULES, COUNTED_RULES + SERVICE_RULES)]
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in counted],
        F.sha2(_listed(*counted), 256).alias("base_sha256"),
        _listed(*every).alias("spans"),
    )
