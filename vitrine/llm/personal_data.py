"""Find and redact personal data: e-mail and IP addresses, payment cards, phone numbers.

Generous generators propose overlapping spans; strict rules accept some of them outright,
and others fail for a stated reason. Boosted trees learn from accepted spans, rewritten in
looser forms where they stand, against those that fail; a threshold calibrated on held-out
examples decides which of the remaining ones to redact.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.texts import texts_of
from vitrine.session import Stash

KINDS = ["email", "ip", "card", "phone"]
TEXT = ["doc_id", "text_hash"]  # what a span belongs to
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL_CHARACTERS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
STRICT = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
# Wider forms: spelled-out addresses, and digit groups in any common layout. A full stop and a blank end a sentence.
LOOSE = {
    "email": re.compile(r"[\w.%+-]{1,64} ?(?:@|[(\[](?i:at)[)\]]) ?[\w-]+(?:(?:\.| \. | ?[(\[](?i:dot|\.)[)\]] ?)[\w-]+)+"),
    "ip": re.compile(r"(?<![\w.])[0-9]{1,3}(?:(?:\.| ?\. | ?[(\[](?i:dot|\.)[)\]] ?)[0-9]{1,3}){3}(?!\w)"),
    "digits": re.compile(r"\(?\+?[0-9](?:(?:[\x20./,-]|\x20?\(|\)[\x20/-]?|\x20[\x20/-]\x20?)?[0-9])+"),
}
ONE_NUMBER = re.compile(r"\(?\+?[0-9](?:[\x20.()-]{0,2}[0-9])*")
AT = re.compile(r"@|[(\[](?i:at)[)\]]")
DATE = re.compile(r"(?<![0-9])(?:[12][0-9]{3}([./ -])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([./ -])[0-3]?[0-9]\2[12][0-9]{3})(?![0-9])")
YEARS = re.compile(r"[12][0-9]{3}(\W+[12][0-9]{3})+")
CALL = re.compile(r"\b(?:tel|tél|phone|fon|fax|mobil|móvil|cell|handy|call|anruf|appel|llam|whatsapp|sms)")
DIGIT = re.compile("[0-9]")
FEATURES = ["digits", "length", "groups", "longest_group", "dots", "spaces", "hyphens", "brackets", "letters",
            "after_letter", "before_letter", "after_break", "before_break", "nearby_digits", "call"]
SPAN = "doc_id long, text_hash long, kind string, start int, stop int, strict boolean, label double, features array<double>"


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _accept(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found.split("."))
    return 12 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def strict_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Matches of each kind, leftmost and non-overlapping, that pass its check (kind, start, end)."""
    at, done = text.find("@"), 0
    while at >= 0:  # anchored at the @, which no local part can cross
        domain = DOMAIN.match(text, at)
        start = at
        while start > done and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        if domain and start < at:
            done = domain.end()
            yield "email", start, done
        at = text.find("@", at + 1)
    if DIGIT.search(text):
        for kind, pattern in STRICT.items():
            yield from ((kind, *m.span()) for m in pattern.finditer(text) if _accept(kind, m[0]))


def loose_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Candidates of every kind that their form allows; one span may be proposed as several kinds."""
    if AT.search(text):
        yield from (("email", *m.span()) for m in LOOSE["email"].finditer(text))
    if DIGIT.search(text):
        yield from (("ip", *m.span()) for m in LOOSE["ip"].finditer(text))
        for m in LOOSE["digits"].finditer(text):
            if text[max(0, m.start() - 1):m.start()].isalnum() or text[m.end():m.end() + 1].isalnum():
                continue  # part of a longer code
            for a, b in _numbers(text, *m.span()):
                n = len(DIGIT.findall(text, a, b))
                if 12 <= n <= 19:
                    yield "card", a, b
                if 7 <= n <= 15:
                    yield "phone", a, b


def _numbers(text: str, start: int, stop: int) -> Iterator[tuple[int, int]]:
    """A run of digits and signs, or its parts if it has more digits than any one number: commas, slashes and plus signs part it."""
    if len(DIGIT.findall(text, start, stop)) <= 19:
        yield start, stop
    else:
        yield from (m.span() for m in ONE_NUMBER.finditer(text, start, stop))


def fails(kind: str, text: str, start: int, stop: int) -> bool:
    """Whether something rules out that a looser candidate is personal data of its kind."""
    span = text[start:stop]
    groups = re.findall("[0-9]+", span)
    if kind == "email":  # no top-level domain
        last = re.split(r"[^\w-]", span)[-1]
        return len(last) < 2 or not last.isalpha()
    if kind == "ip":  # out of range, or a numbered list
        return any(int(g) > 255 for g in groups) or (" " in span and max(map(len, groups)) == 1)
    if "," in span or text[max(0, start - 1):start] in ("$", "€", "£", "#") or text[stop:stop + 1] == "%":  # amounts
        return True
    if kind == "card":  # a wrong check sum, or a list of small numbers
        return max(map(len, groups)) < 3 or not luhn("".join(groups))
    if len(groups) == 1:  # any number, unless dialled from abroad or introduced as a phone number
        return not (span.startswith("00") and len(span) > 10) and not _introduced(text, start)
    pairs = groups[0][0] == "0" and len(groups) > 3
    return bool(DATE.search(span) or YEARS.fullmatch(span) or (max(map(len, groups)) < 3 and not pairs)  # lists of small numbers
                or (len(groups) == 2 and "." in span) or (len(groups) == 4 and span.count(".") == 3 and max(map(int, groups)) < 256)
                or (groups[0] in ("978", "979") and sum(map(len, groups)) == 13))  # decimals, IP addresses, book numbers


def _introduced(text: str, start: int) -> bool:
    return bool(CALL.search(text[max(0, start - 20):start].lower()))


def looser_forms(kind: str, span: str) -> list[str]:
    """Other ways in which people write an accepted span."""
    if kind == "email":
        name, domain = span.split("@")
        return [f"{name} (at) {domain.replace('.', ' (dot) ')}", f"{name}[at]{domain.replace('.', '[dot]')}", f"{name} @ {domain}", f"{name}(at){domain}"]
    if kind == "ip":
        return [span.replace(".", x) for x in ("[.]", " (dot) ", " . ", ". ")]
    digits = re.sub("[^0-9]", "", span)
    if kind == "card":
        return [x.join(re.findall("[0-9]{1,4}", digits)) for x in (".", "/", "  ", " - ")]
    return [span[1:], "00" + span[1:], re.sub(r"\W+", ".", span[1:]), re.sub(r"\W+", " ", span[1:]), re.sub(r"^\+[0-9]+\W+", "", span)]


def rewritten(text: str, kind: str, start: int, stop: int, form: int) -> list[float] | None:
    """Features of an accepted span in a looser form where it stands; None if that form is no open candidate."""
    forms = looser_forms(kind, text[start:stop])
    before, new = text[max(0, start - 40):start], forms[form % len(forms)]
    place, text = (kind, len(before), len(before) + len(new)), before + new + text[stop:stop + 40]
    return features(text, *place[1:]) if place in loose_spans(text) and not fails(text=text, kind=kind, start=place[1], stop=place[2]) else None


def examples(n: int = 400) -> list[tuple]:
    """Made-up spans of every kind in looser forms, and others that fail, as rows of SPAN; they serve where a corpus has few."""
    r, out = random.Random(1), []
    word = lambda: "".join(r.choice("abcdefghijklmnoprstuvw") for _ in range(r.randint(2, 9)))
    number = lambda k: "".join(r.choice("0123456789") for _ in range(k))

    def card() -> str:
        digits = number(15)
        return next(digits + c for c in "0123456789" if luhn(digits + c))

    good = {"email": lambda: f"{word()}{r.choice(['', '.' + word(), number(2)])}@{r.choice(['', word() + '.'])}{word()}.{r.choice(['com', 'org', 'net', 'de', 'fr', 'es', 'info'])}",
            "ip": lambda: ".".join(str(r.randint(0, 255)) for _ in range(4)), "card": card,
            "phone": lambda: r.choice([f"+1 ({number(3)}) {number(3)}-{number(4)}", f"+{number(2)} {number(2)} {number(4)} {number(4)}", f"+{number(2)} {number(3)} {number(6)}", f"+1-{number(3)}-{number(3)}-{number(4)}", f"+{number(11)}"])}
    bad = {"email": lambda: f"{word()} @ {number(2)}.{number(2)}", "ip": lambda: ".".join(str(r.randint(200, 999)) for _ in range(4)),
           "card": lambda: r.choice([",".join(number(3) for _ in range(5)), " ".join(number(2) for _ in range(7)), ",".join(number(4) for _ in range(4))]),
           "phone": lambda: r.choice([f"{r.randint(1900, 2050)}-{r.randint(10, 12)}-{r.randint(10, 28)}", f"{r.randint(1900, 2050)}-{r.randint(1900, 2050)}", number(r.randint(7, 15)),
                                      ",".join(number(3) for _ in range(3)), " ".join(number(2) for _ in range(6)), f"{number(5)}.{number(3)}"])}
    for i in range(n):
        before, after = r.choice(["", word() + "\n", f"{word()} {word()} ", f"{word()}: ", f"{word()} ("]), r.choice(["", "\n" + word(), f" {word()} {word()}", ", " + word(), ". " + word(), ")"])
        for kind in KINDS:
            lead = before + r.choice(["", "call "]) if kind == "phone" else before
            span = good[kind]()
            found = rewritten(lead + span + after, kind, len(lead), len(lead) + len(span), i)
            if found:
                out.append((-1 - i, 0, kind, 0, 0, False, 1.0, found))
            text = before + bad[kind]() + after
            out += [(-1 - i, 0, kind, a, b, False, 0.0, features(text, a, b)) for k, a, b in loose_spans(text) if k == kind and fails(k, text, a, b)]
    return out


def features(text: str, start: int, stop: int) -> list[float]:
    """Format of the span and what stands around it, in the order of FEATURES. None repeats a strict rule's check sum."""
    span, before, after = text[start:stop], text[max(0, start - 12):start], text[stop:stop + 12]
    groups = re.findall("[0-9]+", span)
    count = span.count
    return [float(x) for x in (
        sum(map(len, groups)), len(span), len(groups), max(map(len, groups), default=0), count("."), count(" "), count("-"),
        count("(") + count(")"), sum(c.isalpha() for c in span), before[-1:].isalnum(), after[:1].isalnum(),
        before[-1:] in ("", "\n"), after[:1] in ("", "\n"), sum(c.isdigit() for c in before + after), _introduced(text, start))]


def propose(docs: DataFrame) -> DataFrame:
    """All strict spans and the looser candidates, with features.

    Column `label` is 0 for candidates that fail and null for open ones. Each strict span comes
    once more in a looser form, with label 1, as an example to learn from.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list = []

        def out() -> pa.RecordBatch:
            types = [pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.bool_(), pa.float64(), pa.list_(pa.float64())]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 8, types)], [f.split()[0] for f in SPAN.split(", ")])

        for b in batches:
            for doc_id, text_hash, text in zip(b["doc_id"].to_pylist(), b["text_hash"].to_pylist(), b["text"]):
                text = text.as_py() or ""
                strict = set(strict_spans(text))
                for span in sorted(strict | {s for s in loose_spans(text)}):
                    label = 0.0 if span not in strict and fails(span[0], text, *span[1:]) else None
                    rows.append((doc_id, text_hash, *span, span in strict, label, features(text, *span[1:])))
                    other = rewritten(text, *span, span[1]) if span in strict else None
                    if other:
                        rows.append((doc_id, text_hash, *span, False, 1.0, other))
                if len(rows) > 10_000:
                    yield out()
                    rows = []
        yield out()

    return texts_of(docs).withColumn("text_hash", F.xxhash64("text")).mapInArrow(scan, SPAN)


def _judge(spans: DataFrame, least_precision: float) -> DataFrame:
    """Strict spans, and the open candidates that the trees take for personal data.

    Per kind, a model learns from every labelled span of the corpus and from made-up ones; a quarter
    is held out. Spans with the same features are one row that weighs as much as all of them. Either source
    and either label weigh the same, so a span's chance does not hang on how common its kind or form is.
    The threshold, to a ten-thousandth, is the lowest at which `least_precision` of the held-out
    weight above it is personal data.
    """
    spark, open_ones = spans.sparkSession, spans.filter("not strict and label is null")
    made = spark.createDataFrame(examples(), SPAN).withColumn("made", F.lit(True))
    held = F.pmod(F.xxhash64(*TEXT, "kind", "start", "stop", "label"), F.lit(4)) == 0
    labelled = spans.filter("label is not null").withColumn("made", F.lit(False)).unionByName(made).withColumn("held", held).groupBy(
        "kind", "made", "label", "held", "features").agg(F.count(F.lit(1)).alias("n")).persist()
    sizes = {(r["kind"], r["made"], r["label"]): r["n"] for r in labelled.groupBy("kind", "made", "label").agg(F.sum("n").alias("n")).collect()}
    keep = ["doc_id", "text_hash", "kind", "start", "stop", "strict"]
    out = spans.filter("strict").select(keep)
    for kind in sorted(r["kind"] for r in open_ones.select("kind").distinct().collect()):
        own = {(m, label): n for (k, m, label), n in sizes.items() if k == kind}
        sources = Counter(label for _, label in own)
        weight = F.coalesce(*(F.when((F.col("made") == m) & (F.col("label") == label), sum(own.values()) / (2 * sources[label] * n)) for (m, label), n in own.items()))
        rows = labelled.filter(F.col("kind") == kind).withColumn("w", F.col("n") * weight).withColumn("x", array_to_vector("features"))
        model = GBTClassifier(featuresCol="x", labelCol="label", weightCol="w", maxIter=8, maxDepth=3, seed=1).fit(rows.filter("not held").sortWithinPartitions("features", "label", "made"))
        rated = lambda rows: model.transform(rows).withColumn("p", F.floor(vector_to_array("probability")[1] * 10_000))
        found = rated(rows.filter("held")).groupBy("p").agg(F.sum("w").alias("w"), F.sum(F.col("label") * F.col("w")).alias("right")).toPandas().sort_values("p", ascending=False)
        good = found["p"][found["right"].cumsum() / found["w"].cumsum() >= least_precision]
        if len(good):
            out = out.union(rated(open_ones.filter(F.col("kind") == kind).withColumn("x", array_to_vector("features"))).filter(F.col("p") >= int(good.min())).select(keep))
    labelled.unpersist()
    return out


def find_spans(docs: DataFrame, least_precision: float = 0.95) -> DataFrame:
    """Personal data in whole texts: doc_id, text_hash, kind, start, stop (code points, end exclusive), strict.

    Spans belong to a doc_id with its text: equal rows have theirs once, and a doc_id that is
    used for several texts keeps them apart. Every strict span stays. An added span never overlaps a strict one, whatever the
    kind; of added ones that overlap, the first stays. Null and empty texts have none.
    """
    stash = Stash(docs.sparkSession)
    chosen = stash.put("chosen", _judge(stash.put("spans", propose(docs)), least_precision).distinct())
    stash.drop("spans")
    # Strict ends so far, from either side, and where the previous added span ended.
    by_doc = Window.partitionBy(TEXT)
    ahead = by_doc.orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    behind = by_doc.orderBy("start", "stop").rowsBetween(1, Window.unboundedFollowing)
    extra = chosen.filter("not strict").select(TEXT).distinct()
    mixed = chosen.join(extra, TEXT).withColumn("left", F.max("stop").over(ahead)).withColumn("right", F.min(F.when(F.col("strict"), F.col("start"))).over(behind))
    added = mixed.filter(~F.col("strict") & (F.coalesce("left", F.lit(0)) <= F.col("start")) & (F.coalesce("right", F.col("stop")) >= F.col("stop")))
    return chosen.filter("strict").union(added.select(chosen.columns))


def summarize(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """One row per document: counts of strict spans by kind, the SHA-256 of their list, and all spans as text.

    A list has kind:start:end by start, then kind as in KINDS, joined by commas.
    """
    order = sum((F.when(F.col("kind") == k, i).otherwise(0) for i, k in enumerate(KINDS)), F.lit(0))
    item = F.struct("start", order.alias("o"), "stop", F.concat_ws(":", "kind", "start", "stop").alias("s"))
    joined = lambda when: F.array_join(F.transform(F.array_sort(F.collect_list(F.when(when, item))), lambda x: x["s"]), ",")
    strict = F.col("strict")
    rows = spans.groupBy(TEXT).agg(
        *(F.count(F.when(strict & (F.col("kind") == k), 1)).alias(f"n_{k}") for k in KINDS), joined(strict).alias("base"), joined(F.lit(True)).alias("spans"))
    out = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("text_hash")).join(rows, TEXT, "left")
    return out.select("doc_id", *(F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k in KINDS),
                      F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace every span of `text` by its kind in angle brackets; other columns and documents stay as they are."""
    own_id, own_hash, found = (_unused(name, docs) for name in ("id", "hash", "cuts"))
    cuts = spans.groupBy(F.col("doc_id").alias(own_id), F.col("text_hash").alias(own_hash)).agg(F.array_sort(F.collect_list(F.struct("start", "stop", "kind"))).alias(found))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        return texts.combine(cuts, _cut)

    same = (F.col("doc_id").cast("long") == F.col(own_id)) & (F.xxhash64(F.col("text").cast("string")) == F.col(own_hash))
    marked = docs.join(cuts.hint("merge"), same, "left")  # the same plan at every size: spans grow with the documents
    return marked.withColumn("text", F.when(F.col(found).isNotNull(), cut("text", found)).otherwise(F.col("text"))).select([F.col(f"`{c}`") for c in docs.columns])


def _unused(name: str, docs: DataFrame) -> str:
    """`name`, made longer until no column of `docs` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _cut(text: str | None, cuts: list | None) -> str | None:
    if text is None or cuts is None:
        return text
    out, done = [], 0
    for c in cuts:
        start, stop = max(done, c["start"]), c["stop"]
        if stop > done:
            out += [text[done:start], f"<{c['kind']}>"]
            done = stop
    return "".join([*out, text[done:]])
