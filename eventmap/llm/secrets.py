"""Finding secrets in texts, and linking the parts of multipart credentials.

Some secrets are plain from their own form (a labelled value, an access key
id, a long hex string).  Others are not: an unlabelled random token, an account
name or an address is harmless alone, but together they open a door.  Such weak
candidates are reported only where the parts that complete them lie nearby.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmap.llm.common import bound, running

_LABELLED = r"""["']?\x20*[:=]\x20*["']?"""


@dataclass(frozen=True)
class Part:
    """One kind of credential part.

    ``pattern`` is matched leftmost and without overlap.  A match counts if its
    group ``group`` has ``least`` characters or more and contains a match of
    each of ``needs``.  Texts without one of the strings ``hints`` are not searched.
    ``role`` is the part it plays in a credential, and
    ``completed_by`` the roles that must lie nearby for it to be reported.
    """
    kind: str
    pattern: str
    role: str
    group: int = 0
    least: int = 1
    needs: tuple[str, ...] = ()
    hints: tuple[str, ...] = ()
    completed_by: tuple[str, ...] = ()


PARTS = (
    Part("assign", "(?i)(password|passwd|secret|token|api_?key)" + _LABELLED + "([A-Za-z0-9+/_.=-]+)",
         "secret", group=2, least=8, hints=(":", "=")),
    Part("access", "AKIA[A-Z0-9]{12,}", "identifier", hints=("AKIA",)),
    Part("hex", "(?<![0-9a-f])[0-9a-f]{32,}", "other"),
    Part("key", "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}", "secret", needs=("[a-z]", "[A-Z]", "[0-9]"),
         hints=("AKIA", ":", "="),  # those of the identifiers that complete it
         completed_by=("identifier",)),
    Part("account", "(?i)(client_?id|account|user(?:name)?|login)" + _LABELLED + "([A-Za-z0-9@+_.-]+)",
         "identifier", group=2, least=3, hints=(":", "="), completed_by=("secret", "endpoint")),
    Part("endpoint", r"""(?<![A-Za-z0-9+.-])[A-Za-z][A-Za-z0-9+.-]*://[^\s"'<>]+""", "endpoint",
         hints=("://",), completed_by=("identifier", "secret")),
)
STRONG = tuple(p.kind for p in PARTS if not p.completed_by)
ROLES = ("identifier", "secret", "endpoint")
SCOPE_END = r"\n[\x20\t\r]*\n"
_BREAK = len(PARTS)
_SPANS = "array<struct<start:int,end:int,kind:int>>"


def _found(text: Column, pattern: str) -> Column:
    """All matches with their places: code points from 0, the end exclusive."""
    def placed(matches: Column, gaps: Column) -> Column:
        steps = F.transform(matches, lambda m, i: F.length(F.get(gaps, i)) + F.length(m))
        return bound(running(steps, lambda a, b: a + b, F.lit(0)), lambda ends: F.transform(
            matches, lambda m, i: F.struct((F.get(ends, i) - F.length(m)).alias("start"),
                                           F.get(ends, i).alias("end"), m.alias("match"))))

    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                 lambda matches: bound(F.split(text, pattern, -1), lambda gaps: placed(matches, gaps)))


def _spans(text: Column, part: Part, kind: int) -> Column:
    """Where the part occurs, as ``_SPANS``."""
    def fits(match: Column) -> Column:
        value = F.regexp_extract(match, part.pattern, part.group) if part.group else match
        ok = F.length(value) >= part.least
        for need in part.needs:
            ok = ok & value.rlike(need)
        return ok

    hinted = F.lit(not part.hints)
    for hint in part.hints:
        hinted = hinted | F.contains(text, F.lit(hint))
    fitting = F.filter(_found(text, part.pattern), lambda m: fits(m["match"]))
    return F.when(hinted & text.rlike(part.pattern), F.transform(fitting, lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), F.lit(kind).alias("kind")))) \
        .otherwise(F.array().cast(_SPANS))


def _near(found: DataFrame, reach: int) -> DataFrame:
    """The weak parts of each text whose complementary parts lie nearby.

    An interval join inside scopes (blocks between blank lines): positions are
    cut into cells of ``reach`` characters, each cell keeps only the first and
    last start of each role, and a weak part looks into its own cell and the two
    beside it.  No pairs of parts are formed.
    """
    weak = [i for i, p in enumerate(PARTS) if p.completed_by]
    rows = (found.where(F.exists("__found", lambda s: s["kind"].isin(weak)) & (F.size("__found") > 1))
            .dropDuplicates(["__id", "__of"])
            .select("__id", "__of", F.explode(F.concat("__found", "__breaks")).alias("s"))
            .select("__id", "__of", "s.*")
            .withColumn("scope", F.count_if(F.col("kind") == _BREAK).over(
                Window.partitionBy("__id", "__of").orderBy("start", "kind")))
            .where(F.col("kind") != _BREAK)
            .withColumn("cell", F.floor(F.col("start") / reach)))
    place = ["__id", "__of", "scope", "cell"]
    role = F.element_at(F.array(*[F.lit(p.role) for p in PARTS]), F.col("kind") + 1)
    cells = rows.groupBy(*place).agg(
        *[f(F.when(role == r, F.col("start"))).alias(f"{name}_{r}")
          for r in ROLES for name, f in (("first", F.min), ("last", F.max))])
    looking = rows.where(F.col("kind").isin(weak)).withColumn(
        "cell", F.explode(F.array(*[F.col("cell") + d for d in (-1, 0, 1)])))
    a, b = looking.alias("a"), cells.alias("b")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in place]
    met = a.join(b, same).groupBy("a.__id", "a.__of", "a.start", "a.end", "a.kind").agg(
        *[F.coalesce(F.max((F.col(f"first_{r}") <= F.col("a.start") + reach)
                           & (F.col(f"last_{r}") >= F.col("a.start") - reach)), F.lit(False)).alias(r)
          for r in ROLES])
    complete = F.lit(False)
    for i in weak:
        all_met = F.lit(True)
        for r in PARTS[i].completed_by:
            all_met = all_met & F.col(r)
        complete = complete | ((F.col("kind") == i) & all_met)
    return met.where(complete).groupBy("__id", "__of").agg(
        F.collect_list(F.struct("start", "end", "kind")).alias("__linked"))


def find_secrets(docs: DataFrame, key: str, text: str = "text", reach: int = 400) -> DataFrame:
    """Add ``secrets``: the secrets of each text as an array of (start, end, kind).

    Spans are in code points with the end exclusive, sorted by start, then by
    the order of ``PARTS``.  Strong kinds are always reported; weak ones only
    if all parts that complete them start in the same scope at most ``reach``
    characters away.  Every row is kept, repeated ones included, and has an empty array
    where nothing was found or the text is null.  ``key`` tells texts apart so
    that no task gathers many of them; it may be null or repeat.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumn("__found", F.concat(*[_spans(body, p, i) for i, p in enumerate(PARTS)]))
    strong = [i for i, p in enumerate(PARTS) if not p.completed_by]
    weak_here = F.exists("__found", lambda s: ~s["kind"].isin(strong))
    found = found.withColumn("__digest", F.when(weak_here, F.xxhash64(text)))
    linked = _near(found.select(
        F.col(key).alias("__id"), F.col("__digest").alias("__of"), "__found",
        _spans(body, Part("break", SCOPE_END, ""), _BREAK).alias("__breaks")), reach)
    both = found.join(linked, found[key].eqNullSafe(linked["__id"])
                      & (found["__digest"] == linked["__of"]), "left")
    kept = F.filter(found["__found"], lambda s: s["kind"].isin(strong))
    spans = F.concat(kept, F.coalesce("__linked", F.array().cast(_SPANS)))
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    named = F.transform(by_start, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"),
        F.element_at(F.array(*[F.lit(p.kind) for p in PARTS]), s["kind"] + 1).alias("kind")))
    return both.select(*[found[c] for c in docs.columns if c != "secrets"], named.alias("secrets"))


def count_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[REDACTED]") -> Column:
    """The text with each stretch covered by ``spans`` replaced by ``mark``.
    Texts without spans, and null ones, stay as they are."""
    def cut(reached: Column) -> Column:
        def piece(s: Column, i: Column) -> Column:
            done = F.coalesce(F.get(reached, i - 1), F.lit(0))
            return F.when((i == 0) | (s["start"] > done),
                          F.concat(F.substring(text, done + 1, s["start"] - done), F.lit(mark))).otherwise("")

        rest = F.substring(text, F.element_at(reached, -1) + 1, F.length(text))
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    ends = running(F.transform(spans, lambda s: s["end"]), F.greatest, F.lit(0))
    return F.when(F.size(spans) > 0, bound(ends, cut)).otherwise(text)
