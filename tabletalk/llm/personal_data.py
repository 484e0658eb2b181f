"""Find and redact personal data with built-in functions only.

Patterns with checks (address parts, check digits, lengths) find e-mail and IP addresses,
payment cards and phone numbers.  Two wider generators propose further spans, which may
overlap these: words that mix letters and digits, and long digit groups.  Boosted trees judge
each proposal by its format and the text before it, and a threshold calibrated for precision
selects those to redact.  The trees are compiled into one SQL expression, so a corpus is
searched in a single projection without a shuffle.

The patterns use possessive quantifiers and start only where a run of characters starts, so
their cost stays linear, also on very long runs.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletalk.llm.common import let
from tabletalk.session import stored

KINDS = ("email", "ip", "card", "phone", "secret", "number")
BASE_KINDS = 4
NAME, HOST = "A-Za-z0-9._%+-", "A-Za-z0-9-"
EMAIL = rf"(?:(?<![{NAME}])|\G)[{NAME}]++@[{HOST}]++(?:\.[{HOST}]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Proposals: words of 12 or more characters with a digit, and groups of 9 or more digits.
WORD = r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])[A-Za-z0-9_+/=-]{12,}+"
DIGITS = r"(?<![0-9])[0-9](?:[\x20().-]{0,2}[0-9]){8,}+"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
CONTEXT = 24
BLOCK = 128
SPAN = "array<struct<start:int,kind:int,end:int>>"

# Formats that settle a proposal, used as labels for training.
KNOWN_SECRET = r"^AKIA[0-9A-Z]{16}$|^[0-9a-f]{32,}$|(?i)^(?:password|passwd|secret|token|api_?key)=.{8,}$"
SECRET_CUE = r"(?i)pass|pwd|secret|token|key|auth|credential|login"
NUMBER_CUE = r"(?i)phone|tel|fax|mobil|call|card|account|iban|konto|cuenta|compte|passport|\+[0-9]{0,3}[ (]*$"
FEATURES = ("length", "digits", "capitals", "variety", "switches", "separators", "secret_cue", "number_cue")


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each value of an integer array joined with all before it, such as running sums.

    Appending to an array copies it, so values are joined in blocks first and then across them.
    """
    def simple(part: Column) -> Column:
        return F.aggregate(part, F.array().cast("array<int>"), lambda done, n: F.array_append(
            done, F.coalesce(join(F.get(done, F.size(done) - 1), n), n)))

    blocks = let(values, lambda v: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(v) - 1, F.lit(0)), F.lit(BLOCK)),
        lambda at: simple(F.slice(v, at + 1, F.lit(BLOCK)))))
    return let(blocks, lambda blocks: let(
        simple(F.transform(blocks, lambda b: F.get(b, F.size(b) - 1))),
        lambda totals: F.flatten(F.transform(blocks, lambda b, i: F.transform(
            b, lambda n: F.coalesce(join(F.get(totals, i - 1), n), n))))))


def _matches(text: Column, pattern: str, needs: str | None = None) -> Column:
    """All matches in order, as structs of start, end (in characters), hit and the text before it."""
    empty = F.array().cast("array<struct<start:int,end:int,hit:string,before:string>>")

    def placed(hits: Column, gaps: Column) -> Column:
        # A match starts after all gaps and matches before it.
        ends = running(F.transform(hits, lambda h, i: F.char_length(F.get(gaps, i)) + F.char_length(h)),
                       lambda before, n: before + n)
        return let(ends, lambda ends: F.transform(hits, lambda h, i: F.struct(
            (F.get(ends, i) - F.char_length(h)).alias("start"), F.get(ends, i).alias("end"), h.alias("hit"),
            F.right(F.get(gaps, i), F.lit(CONTEXT)).alias("before"))))

    found = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hits: F.when(
        F.size(hits) == 0, empty).otherwise(let(F.split(text, pattern, -1), lambda gaps: placed(hits, gaps))))
    return found if needs is None else F.when(F.contains(text, F.lit(needs)), found).otherwise(empty)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def base_spans(text: Column) -> Column:
    """Checked e-mail, IP, card and phone spans, sorted by start and kind; ends are exclusive."""
    def kept(kind: int, found: Column, check) -> Column:
        return F.transform(F.filter(found, lambda m: check(m["hit"])), lambda m: F.struct(
            m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    return F.array_sort(F.concat(
        kept(0, _matches(text, EMAIL, "@"), lambda h: F.lit(True)),
        kept(1, _matches(text, IP, "."), lambda h: h.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        kept(2, _matches(text, CARD), lambda h: F.char_length(_digits(h)).between(12, 19) & F.call_function("luhn_check", _digits(h))),
        kept(3, _matches(text, PHONE, "+"), lambda h: F.char_length(_digits(h)).between(9, 15)),
    ))


def _described(found: Column, kind: int) -> Column:
    """Proposals with their features."""
    def share(hit: Column, pattern: str) -> Column:
        return F.char_length(F.regexp_replace(hit, pattern, "")) / F.char_length(hit)

    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"), m["hit"].alias("hit"),
        F.least(F.char_length(m["hit"]), F.lit(64)).cast("double").alias("length"),
        share(m["hit"], "[^0-9]").alias("digits"),
        share(m["hit"], "[^A-Z]").alias("capitals"),
        (F.size(F.array_distinct(F.split(F.left(m["hit"], F.lit(64)), ""))) / F.least(
            F.char_length(m["hit"]), F.lit(64))).alias("variety"),
        F.regexp_count(m["hit"], F.lit("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]")).cast("double").alias("switches"),
        share(m["hit"], "[A-Za-z0-9]").alias("separators"),
        F.concat(m["before"], m["hit"]).rlike(SECRET_CUE).cast("double").alias("secret_cue"),
        m["before"].rlike(NUMBER_CUE).cast("double").alias("number_cue")))


def proposals(text: Column) -> Column:
    """Spans of the two wide generators, with features; they may overlap each other."""
    return F.when(text.rlike("[0-9]"), F.concat(
        _described(_matches(text, WORD), 4), _described(_matches(text, DIGITS), 5)))


class Model(NamedTuple):
    trees: list  # (weight, nested (feature, threshold, left, right) or leaf value)
    threshold: float


def _tree(node) -> tuple | float:
    """A fitted tree as nested tuples."""
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _tree(node.leftChild()), _tree(node.rightChild())


def probability(trees: list, proposal: Column) -> Column:
    """The boosted trees' probability that a proposal is personal data, as one expression."""
    def value(tree) -> Column:
        if isinstance(tree, float):
            return F.lit(tree)
        feature, threshold, left, right = tree
        return F.when(proposal[FEATURES[feature]] <= threshold, value(left)).otherwise(value(right))

    margin = F.lit(0.0)
    for weight, tree in trees:
        margin = margin + weight * value(tree)
    return 1 / (1 + F.exp(-2 * margin))


def train(docs: DataFrame, text: str = "text", max_rows: int = 20_000, precision: float = 0.95) -> Model | None:
    """Fit the trees on proposals labelled by their own format or by an overlapping checked span.

    About ``max_rows`` rows of ``docs`` are read for it.  A fifth of the proposals is left
    out of training; the threshold is the lowest at which their precision reaches
    ``precision``.  None if the sample lacks either class.
    """
    rows = docs.select(F.col(text).alias("text"))
    total = rows.count()
    steps = 1 << 20
    sample = rows.filter(F.pmod(F.xxhash64("text"), F.lit(steps)) < min(steps, steps * max_rows // max(total, 1) + 1))
    found = sample.select(base_spans(F.col("text")).alias("base"), F.explode(proposals(F.col("text"))).alias("p"))
    covered = F.exists("base", lambda b: (b["start"] < F.col("p.end")) & (b["end"] > F.col("p.start")))
    labelled = found.select("p.*", F.when(
        F.col("p.kind") == 4, F.col("p.hit").rlike(KNOWN_SECRET)).otherwise(covered).cast("double").alias("label"))
    labelled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(labelled)
    labelled = stored(labelled.select("features", *FEATURES, "label", (F.pmod(F.xxhash64("hit"), F.lit(5)) == 0).alias(
        "left_out")), "labelled-proposals")
    classes = {r[0] for r in labelled.filter("NOT left_out").select("label").distinct().collect()}
    if len(classes) < 2:
        return None
    fitted = GBTClassifier(maxIter=8, maxDepth=4, seed=1).fit(
        labelled.filter("NOT left_out").select("features", "label"))
    trees = [(w, _tree(t._java_obj.rootNode())) for w, t in zip(fitted.treeWeights, fitted.trees)]
    # Trees give few different scores; two decimals keep the table small in any case.
    scored = labelled.filter("left_out").select(
        F.floor(100 * probability(trees, F.struct(*FEATURES))).alias("percent"), "label")
    table = scored.groupBy("percent").agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy(
        F.desc("percent")).collect()
    threshold, good, n = 0.5, 0.0, 0
    for row in table:
        good, n = good + row.good, n + row.n
        if good >= precision * n:
            threshold = row.percent / 100
    return Model(trees, max(threshold, 0.2))


def all_spans(text: Column, model: Model | None) -> Column:
    """A struct of the ``base`` spans and ``spans``, which adds the selected proposals.

    A null text counts as empty and has no spans.
    """
    text = F.coalesce(text, F.lit(""))
    if model is None:
        return let(base_spans(text), lambda base: F.struct(base.alias("base"), base.alias("spans")))
    chosen = F.transform(
        F.filter(F.coalesce(proposals(text), F.array()), lambda p: probability(model.trees, p) >= model.threshold),
        lambda p: F.struct(p["start"].alias("start"), p["kind"].alias("kind"), p["end"].alias("end")))
    return let(base_spans(text), lambda base: F.struct(
        base.alias("base"), F.array_sort(F.concat(base, chosen)).alias("spans")))


def as_text(spans: Column) -> Column:
    """Spans as "kind:start:end", joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def replaced(group: Column) -> Column:
        """The text from the end of the last cut before a group of cuts to the end of its last one."""
        begin = F.get(group, F.lit(0))["at"]
        piece = F.substr(text, begin + 1, F.get(group, F.size(group) - 1)["start"] - begin)
        return let(piece, lambda piece: F.array_join(F.transform(group, lambda c: F.concat(
            F.substr(piece, c["at"] - begin + 1, c["start"] - c["at"]), F.get(names, c["kind"]))), ""))

    def joined(done: Column) -> Column:
        cuts = F.filter(F.transform(spans, lambda s, i: F.struct(
            F.coalesce(F.get(done, i - 1), F.lit(0)).alias("at"), s["start"].alias("start"), s["kind"].alias("kind"))),
            lambda c: c["start"] >= c["at"])
        # Finding a position reads the text up to it, so each group of cuts works on its own piece.
        return let(cuts, lambda cuts: F.concat(
            F.array_join(F.transform(F.sequence(F.lit(0), F.size(cuts) - 1, F.lit(BLOCK)), lambda at: let(
                F.slice(cuts, at + 1, F.lit(BLOCK)), replaced)), ""),
            F.substr(text, F.get(done, F.size(done) - 1) + 1)))

    return F.when(F.size(spans) == 0, text).otherwise(
        let(running(F.transform(spans, lambda s: s["end"]), F.greatest), joined))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all rows and columns stay.

    Null texts stay null; repeated rows are treated alike; an empty table stays empty.
    """
    model = train(docs, text)
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
                        all_spans(docs[text], model)["spans"].alias("spans"))
    return whole.select(*[redacted(F.col("doc")[c], F.col("spans")).alias(c) if c == text else F.col("doc")[c].alias(c)
                          for c in docs.columns])
