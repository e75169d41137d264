"""Personal data in texts: strict patterns, and candidates judged by boosted trees.

Strict patterns find most e-mail addresses, IP addresses, card and phone numbers. They fail where
a match runs on into neighbouring digits. Wider generators therefore propose spans again, which may
overlap, and gradient-boosted trees judge each by its format and surroundings. The trees learn from
the corpus itself: candidates that a strict pattern confirms are positive, also when written in forms that
only the generators know, and spoilt copies are negative. What is valid but not confirmed teaches nothing,
as it may well be right. A threshold per kind is calibrated on candidates that were held out. Both steps count the
candidates of all texts: the trees tell candidates apart by their features alone, so those alike are one row with a weight.

All work on texts is built-in expressions over one row; the trees become one, too.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import bind, written

KINDS = ("email", "ip", "card", "phone")
LOCAL, NAME = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
#: Strict patterns. A look-behind spares the starts within a run that cannot match where its first one failed.
STRICT = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@{NAME}++(?:\.{NAME}++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Generators for high recall.
WIDE = {
    "email": rf"(?<!{LOCAL}){LOCAL}++(?:@|\x20?[\[(]at[\])]\x20?){NAME}++(?:(?:\.|\x20?[\[(]dot[\])]\x20?){NAME}++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20-]?[0-9]{4}){2}[\x20-]?[0-9]{2,7}(?![0-9])",
    "phone": r"(?<![0-9])(?:\+[0-9]{1,3}[\x20.-]?)?\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
HINTS = r"(?i)(?:mail|phone|tel|call|mobile|card|visa|account|address|ip|server|host)\W*$"
OTHERWISE = r"(?i)(?:version|v|section|chapter|isbn|issn|order|item|part|rfc|no)\W*$"
OCTETS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
#: An address without an @ has this in its place.
HIDDEN_AT = r"[\[(]at[\])]"
FEATURES = ("kind", "digits", "length", "marks", "plus", "luhn", "octets", "glued", "hint", "otherwise")


@dataclass(frozen=True)
class Boosting:
    """Number and depth of the trees; a kept candidate is right with ``precision``."""

    trees: int = 10
    depth: int = 3
    precision: float = 0.98


def spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as structs ``start``, ``end`` (code points, end exclusive) and ``value``.

    Splitting at the pattern yields what lies between the matches, and so where each one starts.
    """
    def summed(steps: Column) -> Column:
        """Where the matches of a run of steps start, counted from its beginning, and its length."""
        none = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<bigint>").alias("starts"))
        return F.aggregate(steps, none, lambda acc, s: F.struct(
            (acc.at + s.gap + s.own).alias("at"), F.array_append(acc.starts, acc.at + s.gap).alias("starts")))

    def all_starts(steps: Column) -> Column:
        # An append copies its array, so a text with very many matches is summed run by run.
        run = F.ceil(F.sqrt(F.size(steps))).cast("int")
        runs = F.transform(F.sequence(F.lit(0), F.size(steps) - 1, run), lambda k: summed(F.slice(steps, k + 1, run)))

        def shifted(runs: Column) -> Column:
            before = summed(F.transform(runs, lambda r: F.struct(F.lit(0).cast("long").alias("gap"), r["at"].alias("own"))))["starts"]
            return F.flatten(F.zip_with(runs, before, lambda r, at: F.transform(r["starts"], lambda s: s + at)))
        return bind(runs, shifted)

    def place(found: Column) -> Column:
        steps = F.zip_with(found, F.split(text, pattern, -1), lambda m, gap: F.struct(
            F.char_length(gap).cast("long").alias("gap"), F.coalesce(F.char_length(m), F.lit(0)).cast("long").alias("own")))
        starts = bind(steps, all_starts)
        return F.transform(F.arrays_zip(found.alias("value"), F.slice(starts, F.lit(1), F.size(found)).alias("start")), lambda x: F.struct(
            x["start"].alias("start"), (x["start"] + F.char_length(x["value"])).alias("end"), x["value"].alias("value")))
    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn(digits: Column) -> Column:
    """Whether the check digit of a number is right."""
    def doubled(x: Column) -> Column:
        return F.when(x > 9, x - 9).otherwise(x)
    n = F.char_length(digits)
    each = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: bind(
        F.substring(digits, i, F.lit(1)).try_cast("int") * (1 + (n - i) % 2), doubled))
    return F.coalesce(F.aggregate(each, F.lit(0), lambda a, x: a + x) % 10 == 0, F.lit(False))


def _valid(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return value.rlike(OCTETS)
    if kind == "phone":
        return F.char_length(_digits(value)).between(10, 15)
    return bind(_digits(value), lambda d: F.when(F.char_length(d).between(14, 19), luhn(d)).otherwise(F.lit(False)))


def _found(text: Column, patterns: dict[str, str], check: bool) -> Column:
    """Spans of all kinds as structs ``start``, ``kind`` (its place in ``KINDS``), ``end`` and ``value``, in order."""
    def of(k: int, kind: str) -> Column:
        found = spans(text, patterns[kind])
        if check:
            found = F.filter(found, lambda s: _valid(kind, s.value))
        return F.transform(found, lambda s: F.named_struct(
            F.lit("start"), s.start, F.lit("kind"), F.lit(k), F.lit("end"), s.end, F.lit("value"), s.value))
    return F.sort_array(F.concat(*[of(k, kind) for k, kind in enumerate(KINDS)]))


def _context(text: Column, s: Column) -> Column:
    """What surrounds a candidate."""
    before = F.substring(text, F.greatest(s.start - 15, F.lit(1)).cast("int"), F.least(s.start, F.lit(16)).cast("int"))
    beside = F.concat(F.when(s.start > 0, F.substring(text, s.start.cast("int"), F.lit(1))).otherwise(F.lit("")), F.lit(" "),
                      F.substring(text, (s.end + 1).cast("int"), F.lit(1)))
    return F.struct(beside.rlike("[A-Za-z0-9]").alias("glued"), before.rlike(HINTS).alias("hint"), before.rlike(OTHERWISE).alias("otherwise"))


def _features(kind: Column, value: Column, context: Column) -> Column:
    """Format and context of a candidate as numbers."""
    digits = _digits(value)
    made = {
        "kind": kind, "digits": F.char_length(digits), "length": F.char_length(value),
        "marks": F.regexp_count(value, F.lit("[^A-Za-z0-9]")), "plus": value.startswith("+"), "luhn": luhn(digits),
        "octets": value.rlike(OCTETS), **{f: context[f] for f in ("glued", "hint", "otherwise")}}
    return F.struct(*[made[f].cast("double").alias(f) for f in FEATURES])


def _spoilt(kind: Column, value: Column) -> Column:
    """A copy of a candidate that no longer is what it looks like."""
    last = F.right(_digits(value), F.lit(1)).try_cast("int")
    return (F.when(kind == 0, F.regexp_replace(value, "[A-Za-z]", "0")).when(kind == 1, F.regexp_replace(value, r"^[0-9]+", "999"))
            .when(kind == 2, F.concat(F.substring(value, F.lit(1), F.char_length(value) - 1), ((last + 3) % 10).cast("string")))
            .otherwise(F.regexp_replace(value, "[0-9]{4}$", "")))


def _other_forms(kind: Column, value: Column) -> Column:
    """A confirmed candidate as the strict patterns would miss it: phones without country code, addresses without @."""
    phone = r"^.*?([0-9]{3})\)?[\x20.-]([0-9]{3})[\x20.-]([0-9]{4})$"
    hidden = F.regexp_replace(F.regexp_replace(value, r"\.(?=[^@]*$)", " [dot] "), "@", " [at] ")
    return (F.when(kind == 0, F.array(hidden))
            .when(kind == 3, F.array(F.regexp_replace(value, phone, "($1) $2-$3"), F.regexp_replace(value, phone, "$1-$2-$3")))
            .otherwise(F.array().cast("array<string>")))


def _tree(lines: list[str], c: Column) -> Column:
    """One tree of the model's text form as an expression over the candidate ``c``."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return F.lit(float(line.split(":")[1]))
    feature, bound = re.match(r"If \(feature (\d+) <= ([^)]+)\)", line).groups()
    low = _tree(lines, c)
    lines.pop(0)
    return F.when(c[FEATURES[int(feature)]] <= float(bound), low).otherwise(_tree(lines, c))


def _margin(model_text: str, c: Column) -> Column:
    trees = re.split(r"\n\s*Tree \d+ \(weight ([^)]+)\):\n", "\n" + model_text.split("\n", 1)[1])[1:]
    return reduce(lambda a, b: a + b, [float(w) * _tree(t.splitlines(), c) for w, t in zip(trees[::2], trees[1::2])])


@dataclass(frozen=True)
class Judge:
    """The trained trees in text form, and the least margin by kind."""

    trees: str
    least: tuple[float, ...]

    def accepts(self, kind: Column, features: Column) -> Column:
        least = F.get(F.array(*map(F.lit, self.least)), kind)
        return bind(features, lambda f: _margin(self.trees, f) >= least)


def train_judge(docs: DataFrame, text: str = "text", how: Boosting = Boosting()) -> Judge | None:
    """Fit the trees to the candidates of all texts; none if no strict pattern confirms any."""
    t = F.col("t")
    texts = docs.select(F.col(text).alias("t")).where(t.rlike(rf"@|{HIDDEN_AT}|[0-9][0-9.() -]{{6}}[0-9]"))

    def compared(sure: Column) -> Column:
        same = lambda s: lambda b: (b.start == s.start) & (b.end == s.end) & (b.kind == s.kind)
        return F.transform(_found(t, WIDE, False), lambda s: F.struct(s.alias("s"), F.exists(sure, same(s)).alias("right")))
    # What needs the text is found once per candidate, before its other forms are made.
    seen = texts.select("t", F.explode(bind(_found(t, STRICT, True), compared)).alias("c")).select(
        "c.s", "c.right", _context(t, F.col("c.s")).alias("context"), (F.pmod(F.xxhash64("t"), F.lit(4)) == 0).alias("held"))
    s, right = F.col("s"), F.col("right")
    labelled = lambda value, label: F.struct(value.alias("value"), F.lit(label).alias("label"))
    valid = F.coalesce(*[F.when(s["kind"] == k, _valid(kind, s["value"])) for k, kind in enumerate(KINDS)])
    forms = F.concat(F.array(s["value"]), _other_forms(s["kind"], s["value"]))
    taught = (F.when(right, F.concat(F.transform(forms, lambda v: labelled(v, 1.0)),
                                     F.transform(forms, lambda v: labelled(_spoilt(s["kind"], v), 0.0))))
              .when(~valid, F.array(labelled(s["value"], 0.0))))
    rows = seen.select("s", "context", "held", F.explode(taught).alias("x")).select(
        _features(s["kind"], F.col("x.value"), F.col("context")).alias("f"), F.col("x.label").alias("label"), "held").select("f.*", "label", "held")
    rows = written(docs.sparkSession, rows.groupBy(rows.columns).agg(F.count("*").cast("double").alias("times")), "candidates")
    if len(rows.where("not held").select("label").distinct().collect()) < 2:
        return None
    # In one order, so that sums and with them the trees are the same each time.
    ordered = rows.where("not held").coalesce(1).sortWithinPartitions(*FEATURES, "label")
    ready = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(ordered)
    model = GBTClassifier(maxIter=how.trees, maxDepth=how.depth, stepSize=0.3, seed=3, weightCol="times").fit(ready)
    trees = model.toDebugString
    margins = rows.where("held").select("kind", "label", "times", _margin(trees, F.struct(*FEATURES)).alias("margin"))
    steps = [k / 10 for k in range(-10, 21)]
    kept = lambda m, value: F.sum(F.when(F.col("margin") >= m, value))
    sums = margins.groupBy("kind").agg(*[(kept(m, F.col("label") * F.col("times")) / kept(m, F.col("times"))).alias(f"p{k}") for k, m in enumerate(steps)])
    # A kind without a held-out candidate that is right keeps the middle of the scale.
    least = [0.0] * len(KINDS)
    for r in sums.collect():
        good = [m for k, m in enumerate(steps) if r[f"p{k}"] is not None and r[f"p{k}"] >= how.precision]
        least[int(r["kind"])] = good[0] if good else 0.0
    return Judge(trees, tuple(least))


def find_personal_data(docs: DataFrame, text: str = "text", how: Boosting = Boosting()) -> DataFrame:
    """Every row of ``docs`` as struct ``row``, with ``base`` (confirmed by strict patterns) and ``spans`` (all found).

    Both are arrays of ``start``, ``kind`` (place in ``KINDS``), ``end`` and ``value``, ordered by start and kind. An added span
    never overlaps a confirmed one. A null or empty text has none; repeated rows get the same.
    """
    judge = train_judge(docs, text, how)
    t = F.coalesce(F.col(text), F.lit(""))
    empty = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,value:string>>")
    # Texts without an @, a form of it or two digits in a row have nothing that any pattern starts from.
    worth = t.rlike(rf"@|{HIDDEN_AT}|[0-9][\x20().-]*[0-9]")
    found = docs.select(F.struct("*").alias("row"), t.alias("t"), worth.alias("worth"))
    found = found.select("row", "t", "worth", F.when(F.col("worth"), _found(F.col("t"), STRICT, True)).otherwise(empty).alias("base"))
    if judge is None:
        return found.select("row", "base", F.col("base").alias("spans"))

    def added(base: Column) -> Column:
        open_ = F.filter(_found(F.col("t"), WIDE, False), lambda s: ~F.exists(base, lambda b: (s.start < b.end) & (b.start < s.end)))
        taken = F.filter(open_, lambda s: judge.accepts(s.kind, _features(s.kind, s.value, _context(F.col("t"), s))))
        # Where two added spans overlap, the earlier one stays.
        return bind(taken, lambda all_: F.filter(all_, lambda s, i: ~F.exists(F.slice(all_, F.lit(1), i), lambda b: s.start < b.end)))
    more = F.when(F.col("worth"), bind(F.col("base"), added)).otherwise(empty)
    return found.select("row", "base", F.sort_array(F.concat("base", more)).alias("spans"))


def redact(docs: DataFrame, text: str = "text", how: Boosting = Boosting()) -> DataFrame:
    """``docs`` with every span found replaced by its kind in brackets, such as ``[email]``; overlapping spans become one."""
    found = find_personal_data(docs, text, how)
    body = F.col(f"row.{text}")

    def replaced(s: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("done"))
        name = lambda k: F.concat(F.lit("["), F.get(F.array(*map(F.lit, KINDS)), k), F.lit("]"))
        between = lambda acc, to: F.substring(body, (acc.at + 1).cast("int"), F.greatest(to - acc.at, F.lit(0)).cast("int"))
        return F.aggregate(s, start, lambda acc, x: F.struct(
            F.greatest(acc.at, x.end).alias("at"),
            F.when(x.start < acc.at, acc.done).otherwise(F.concat(acc.done, between(acc, x.start), name(x.kind))).alias("done")),
            lambda acc: F.concat(acc.done, F.substring(body, (acc.at + 1).cast("int"), F.char_length(body))))
    new = F.when(F.size("spans") > 0, bind(F.col("spans"), replaced)).otherwise(body)
    return found.select(F.col("row").withField(text, new).alias("row")).select("row.*")
